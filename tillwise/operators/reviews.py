"""Retention plan reporting: a scorecard of its four targets, and retention of won-back customers."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from tillwise.functions.exact import RoundingMode, mean, money_sum
from tillwise.functions.literals import collect_as_literals, create_literal_df
from tillwise.operators.joins import prefilter_by_keys, salted_join
from tillwise.operators.orders import (
    customer_orders,
    aggregate_orders,
    get_first_order_times,
)
from tillwise.operators.pricing import IS_DISCOUNTED, get_sales_with_list_price
from tillwise.operators.scoring import assign_segments, rfm_scores
from tillwise.operators.totals import (
    customer_activity,
    customer_measures,
    snapshot_date,
)
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sources.scratch import materialize, short_lived_scratch

SCORECARD_SCHEMA = {
    "metric": "string",
    "customers": "bigint",
    "measured": "double",
    "target": "double",
    "met": "boolean",
    "previous": "double",
}


@dataclass(frozen=True)
class Target:
    """A metric threshold: an inclusive lower bound, or an exclusive upper bound if ``ceiling`` is set."""

    level: str
    ceiling: bool = False

    def is_met(self, value: Fraction) -> bool:
        """Return whether the exact value meets the target."""
        return (value < Fraction(self.level)) == self.ceiling


# Targets for the success metrics defined in the project brief.
TARGETS = {
    "champion_orders_per_year": Target("3"),
    "at_risk_winback_rate": Target("0.12"),
    "avg_promo_dependency": Target("0.4", ceiling=True),
    "new_customer_retention_30": Target("0.35"),
}


def _days_interval(days: int) -> Column:
    return expr(f"INTERVAL '{days}' DAY")


@dataclass(frozen=True)
class _PointInTimeState:
    """Sales as of a point in time, with the customer segments and snapshot date derived from them."""

    sales: DataFrame
    customers: DataFrame
    snapshot: Column

    @classmethod
    def of(cls, sales: DataFrame, policy: Policy) -> _PointInTimeState:
        measures_df = customer_measures(
            materialize(customer_activity(sales, policy), "activity")
        )
        snapshot = collect_as_literals(snapshot_date(measures_df, "last_purchase"))[
            "snapshot"
        ]
        return cls(
            sales,
            assign_segments(rfm_scores(measures_df), policy.segment_rules),
            snapshot,
        )

    def earlier(self, days: int, policy: Policy) -> _PointInTimeState:
        return self.of(
            self.sales.filter(
                col("invoice_date") < self.snapshot - _days_interval(days)
            ),
            policy,
        )


def _compute_metrics(
    state: _PointInTimeState, prior_state: _PointInTimeState, days: int
) -> dict[str, tuple[int, Fraction]]:
    """Return the customer count and exact value of each metric, omitting metrics with no customers."""
    orders_df = materialize(
        aggregate_orders(state.sales).select("customer_id", "order_time"), "orders"
    )
    recent_counts_df = (
        orders_df.filter(col("order_time") >= state.snapshot - _days_interval(365))
        .groupBy("customer_id")
        .count()
    )
    champions_df = prior_state.customers.filter("segment = 'Champions'").join(
        recent_counts_df, "customer_id", "left"
    )
    avg_dependency = mean("dependency_score", 2, halves=RoundingMode.TO_EVEN).alias(
        "dependency"
    )
    segments_df = state.customers.groupBy("segment").agg(
        expr("count(*) AS customers"), avg_dependency
    )
    at_risk_df = state.customers.join(
        prior_state.customers.filter("segment = 'At Risk'"), "customer_id", "left_semi"
    )
    first_order_time = get("first_times", 0)
    second_order_time = get("first_times", 1)
    new_customers_df = get_first_order_times(orders_df, 2).filter(
        first_order_time.between(
            state.snapshot - _days_interval(days), state.snapshot - _days_interval(30)
        )
    )

    one = lit(1)
    metric_inputs = [
        (champions_df, one, col("count")),
        (
            at_risk_df,
            one,
            col("last_purchase") >= state.snapshot - _days_interval(days),
        ),
        (segments_df, col("customers"), col("dependency")),
        (
            new_customers_df,
            one,
            second_order_time <= first_order_time + _days_interval(30),
        ),
    ]
    metrics = {}
    for metric, (df, customers_per_row, value) in zip(
        TARGETS, metric_inputs, strict=True
    ):
        customer_count, total, row_count = df.agg(
            F.sum(customers_per_row), F.sum(value.cast("decimal(20,2)")), count("*")
        ).first()
        if row_count:
            metrics[metric] = customer_count, Fraction(total or 0) / row_count
    return metrics


def success_scorecard(
    sales: DataFrame, days: int = 90, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the four metrics with their ``TARGETS`` and with their values ``days`` days earlier.

    The metrics are the mean order count over the last year for customers who were Champions at the
    start of the period, the share of customers At Risk at that time who have purchased since, the
    mean of per-segment promotion dependency, and the share of the period's new customers who
    reordered within 30 days, excluding those with less than 30 days of history.
    """
    with short_lived_scratch(sales.sparkSession):
        state = _PointInTimeState.of(sales, policy)
        prior_state = state.earlier(days, policy)
        current_metrics = _compute_metrics(state, prior_state, days)
        previous_metrics = _compute_metrics(
            prior_state, prior_state.earlier(days, policy), days
        )
    rows = []
    for metric, target in TARGETS.items():
        customer_count, value = current_metrics.get(metric, (0, None))
        measured_value, is_met = (
            (float(value), target.is_met(value)) if customer_count else (None, None)
        )
        previous_value = (
            float(previous_metrics[metric][1]) if metric in previous_metrics else None
        )
        rows.append(
            (
                metric,
                customer_count,
                measured_value,
                float(target.level),
                is_met,
                previous_value,
            )
        )
    return create_literal_df(sales.sparkSession, rows, SCORECARD_SCHEMA)


def winback_retention(
    history: DataFrame, sales: DataFrame, products: DataFrame, days: int = 90
) -> DataFrame:
    """Count won-back, retained and full-price retained customers, cohorted by the date they became At Risk.

    A win-back is the first order during an At Risk period in the segment ``history``. It is eligible
    once ``days`` days have passed, and retained if the next order was placed within that window.
    """
    snapshot = collect_as_literals(snapshot_date(sales))["snapshot"]
    start, end = (
        col(column).cast("timestamp_ntz") for column in ("valid_from", "valid_to")
    )
    at_risk_periods_df = materialize(
        history.filter("segment = 'At Risk'").filter(start <= snapshot).drop("segment"),
        "spells",
    )
    sales = prefilter_by_keys(sales, at_risk_periods_df.select("customer_id"))
    orders_df = materialize(customer_orders(sales), "orders")

    winbacks_df = (
        salted_join(orders_df, at_risk_periods_df, "customer_id")
        .filter(
            (col("order_time") >= start) & (end.isNull() | (col("order_time") < end))
        )
        .groupBy("customer_id", "valid_from")
        .agg(expr("min(struct(order_no, order_time, order_value)) AS comeback"))
        .withColumn("order_no", expr("comeback.order_no + 1"))
    )
    discounted_df = get_sales_with_list_price(sales, products).filter(IS_DISCOUNTED)
    discounted_df = discounted_df.selectExpr(
        "customer_id", "invoice_no", "true AS discounted"
    ).distinct()
    with_next_order_df = winbacks_df.join(
        orders_df.filter(col("gap_days") <= days), ["customer_id", "order_no"], "left"
    )
    return (
        at_risk_periods_df.join(
            with_next_order_df, ["customer_id", "valid_from"], "left"
        )
        .join(discounted_df, ["customer_id", "invoice_no"], "left")
        .withColumn(
            "eligible", col("comeback.order_time") <= snapshot - _days_interval(days)
        )
        .withColumn("retained", expr("eligible AND invoice_no IS NOT NULL"))
        .groupBy("valid_from")
        .agg(
            expr("count(*) AS at_risk"),
            expr("count(comeback) AS won_back"),
            expr("count(comeback) / count(*) AS winback_rate"),
            money_sum("comeback.order_value").alias("recovered_revenue"),
            expr(f"count_if(eligible) AS eligible_{days}"),
            expr(f"count_if(retained) AS retained_{days}"),
            expr(
                f"try_divide(count_if(retained), count_if(eligible)) AS retention_{days}"
            ),
            expr("count_if(retained AND discounted IS NULL) AS retained_full_price"),
        )
    )
