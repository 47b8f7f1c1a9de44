"""Analytical queries on loyalty, value, geography and promotions.

Each query takes the feature table or its ``v_rfm`` view. Metrics use half-up rounding (ties away
from zero), while labels are derived from the unrounded values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc, expr, when

from tillwise.functions.exact import (
    mean,
    mean_of_quotients,
    percentage,
    round_to_double,
    weighted_amount,
)
from tillwise.functions.labels import first_match, label_position
from tillwise.functions.literals import create_literal_df
from tillwise.operators.cuts import Cuts, TileEnd, tile_cuts, with_cuts

# Segments ordered by retention spending priority, highest first.
RETENTION_ORDER = (
    "Champions",
    "Loyal Customers",
    "At Risk",
    "Can't Lose Them",
    "Potential Loyalists",
    "Need Attention",
    "Promising",
    "New Customers",
    "Lost",
)
BEST_TENTH, THE_REST = "Top 10%", "Remaining 90%"


def _customer_count() -> Column:
    return expr("count(*) AS customers")


def _return_rate_pct() -> Column:
    return round_to_double("100 * avg(return_rate)", 1)


def loyalty_classes(features: DataFrame) -> DataFrame:
    """Compare customers who are loyal by revenue, by behaviour, by both or by neither."""
    loyalty_class = first_match(
        {
            "Loyal (Both Definitions)": expr("loyal_defa = 1 AND loyal_defb = 1"),
            "Loyal by Revenue": expr("loyal_defa = 1"),
            "Loyal by Behaviour": expr("loyal_defb = 1"),
        },
        otherwise="Discount Hunter / Inactive",
    )
    return (
        features.groupBy(loyalty_class.alias("loyalty_class"))
        .agg(
            _customer_count(),
            mean("monetary", 2).alias("avg_revenue"),
            mean("dependency_score", 3).alias("avg_dependency"),
            mean("frequency", 1).alias("avg_orders"),
            mean("recency", 0).alias("avg_recency_days"),
            _return_rate_pct().alias("return_rate_pct"),
            percentage("satisfaction_flag", 1).alias("pct_satisfied"),
        )
        .orderBy(desc("avg_revenue"), "loyalty_class")
    )


def loyal_revenue_quintiles(features: DataFrame) -> DataFrame:
    """Profile customers who are loyal by revenue, grouped by spend quintile, highest spend first."""
    cuts = tile_cuts("_revenue_cuts", ("-monetary", "customer_id"), 5)
    return (
        with_cuts(features.filter("loyal_defa = 1"), [cuts])
        .groupBy(cuts.band().alias("revenue_quintile"))
        .agg(
            _customer_count(),
            mean("recency", 0).alias("avg_recency"),
            mean("frequency", 1).alias("avg_frequency"),
            mean("monetary", 2).alias("avg_revenue"),
            mean("dependency_score", 3).alias("avg_promo_dependency"),
            mean("tenure_days", 1, per=365.25).alias("avg_tenure_years"),
        )
        .orderBy("revenue_quintile")
    )


def value_tier_profile(features: DataFrame) -> DataFrame:
    """Aggregate behaviour and revenue metrics by value tier."""
    return (
        features.groupBy("value_tier")
        .agg(
            _customer_count(),
            mean("recency", 0).alias("avg_recency"),
            mean("frequency", 1).alias("avg_frequency"),
            mean("tenure_days", 0).alias("avg_tenure_days"),
            mean("dependency_score", 3).alias("avg_dependency"),
            _return_rate_pct().alias("avg_return_rate_pct"),
            percentage("satisfaction_flag", 1).alias("pct_satisfied"),
            mean("monetary", 2).alias("avg_revenue"),
        )
        .orderBy(desc("avg_revenue"), "value_tier")
    )


def high_value_warnings(
    features: DataFrame,
    max_recency: int = 90,
    max_dependency: float = 0.7,
    max_return_rate: float = 0.3,
) -> DataFrame:
    """Return High-tier customers who exceed any risk threshold, sorted by spend descending."""
    risk_flag = first_match(
        {
            "Long-Inactive High Value": col("recency") > max_recency,
            "Promo Dependent": col("dependency_score") > max_dependency,
            "High Returner": col("return_rate") > max_return_rate,
        }
    )
    return (
        features.withColumn("risk_flag", risk_flag)
        .filter("value_tier = 'High' AND risk_flag IS NOT NULL")
        .orderBy(desc("monetary"), "customer_id")
        .select(
            "customer_id",
            "segment",
            "recency",
            "frequency",
            round_to_double("monetary", 2).alias("lifetime_revenue"),
            round_to_double("dependency_score", 3).alias("promo_dependency"),
            round_to_double("100 * return_rate", 1).alias("return_rate_pct"),
            "satisfaction_flag",
            "risk_flag",
        )
    )


def _join_customer_countries(features: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each customer's feature row to every distinct country in their raw lines."""
    return features.join(
        lines.select("customer_id", "country").distinct(), "customer_id"
    )


def country_demand(
    features: DataFrame,
    lines: DataFrame,
    min_customers: int = 10,
    organic_below: float = 0.4,
    mixed_below: float = 0.65,
) -> DataFrame:
    """Classify each country's demand as organic, mixed or promotion-driven.

    A customer with several countries is counted fully in each, so country revenues can sum to more
    than the overall total.
    """
    avg_dependency = mean("dependency_score")
    demand_type = first_match(
        {
            "Organic Demand": avg_dependency < organic_below,
            "Mixed": avg_dependency < mixed_below,
        },
        otherwise="Promo Driven",
    )
    return (
        _join_customer_countries(features, lines)
        .groupBy("country")
        .agg(
            _customer_count(),
            round_to_double("sum(monetary)", 0).alias("total_revenue"),
            mean("dependency_score", 3).alias("avg_dependency"),
            mean("frequency", 1).alias("avg_frequency"),
            mean("recency", 0).alias("avg_recency"),
            _return_rate_pct().alias("avg_return_rate_pct"),
            demand_type.alias("demand_type"),
        )
        .filter(col("customers") >= min_customers)
        .orderBy(desc("total_revenue"), asc_nulls_last("country"))
    )


def country_opportunity(
    features: DataFrame, lines: DataFrame, min_customers: int = 5, top: int = 15
) -> DataFrame:
    """Return the ``top`` countries ranked by promotion-independent spend per customer."""
    return (
        _join_customer_countries(features, lines)
        .groupBy("country")
        .agg(
            _customer_count(),
            mean("monetary", 0).alias("avg_revenue_per_customer"),
            mean("dependency_score", 3).alias("avg_dependency"),
            round_to_double("sum(monetary)", 0).alias("total_revenue"),
            weighted_amount("monetary", "1 - dependency_score", per_row=True).alias(
                "opportunity_score"
            ),
        )
        .filter(col("customers") >= min_customers)
        .orderBy(desc("opportunity_score"), asc_nulls_last("country"))
        .limit(top)
    )


def promo_sunset_candidates(
    features: DataFrame,
    phase_out_above: float = 0.7,
    few_orders: int = 5,
    reduce_above: float = 0.5,
    high_spend: int = 500,
    maintain_below: float = 0.4,
) -> DataFrame:
    """Recommend a promotion action (phase out, reduce, maintain or monitor) per segment and value tier.

    The ``*_above`` and ``*_below`` thresholds apply to the group's mean dependency score.
    """
    avg_dependency = mean("dependency_score")
    avg_spend = mean("monetary")
    avg_orders = mean("frequency")
    promo_action = first_match(
        {
            "🔴 Phase Out Promos — Low loyalty signal": (
                avg_dependency > phase_out_above
            )
            & (avg_orders < few_orders),
            "🟡 Reduce Gradually — High value, test sensitivity": (
                avg_dependency > reduce_above
            )
            & (avg_spend > high_spend),
            "🟢 Maintain — Organically loyal": avg_dependency < maintain_below,
        },
        otherwise="⚪ Monitor — Insufficient signal",
    )
    return (
        features.groupBy("segment", "value_tier")
        .agg(
            _customer_count(),
            mean("dependency_score", 3).alias("avg_dependency"),
            mean("monetary", 2).alias("avg_revenue"),
            mean("frequency", 1).alias("avg_frequency"),
            mean("recency", 0).alias("avg_recency"),
            weighted_amount("monetary", "dependency_score").alias("at_risk_revenue"),
            promo_action.alias("promo_action"),
        )
        .orderBy(desc("at_risk_revenue"), "segment", "value_tier")
    )


def promo_rollout_phases(
    features: DataFrame,
    min_dependency: tuple[float, float, float] = (0.8, 0.6, 0.4),
    spend_below: tuple[int, int] = (300, 600),
) -> DataFrame:
    """Aggregate customers and at-risk revenue by promotion sunset phase. Thresholds are given per phase."""
    dependency = col("dependency_score")
    spend = col("monetary")
    rollout_phase = first_match(
        {
            "Phase 1 — Immediate sunset": (dependency >= min_dependency[0])
            & (spend < spend_below[0]),
            "Phase 2 — Q2 reduction": (dependency >= min_dependency[1])
            & (spend < spend_below[1]),
            "Phase 3 — Test & monitor": dependency >= min_dependency[2],
        },
        otherwise="No change — Organic",
    )
    return (
        features.groupBy(rollout_phase.alias("rollout_phase"))
        .agg(
            _customer_count(),
            mean("monetary", 0).alias("avg_revenue"),
            mean("dependency_score", 3).alias("avg_dependency"),
            weighted_amount("monetary", "dependency_score").alias(
                "projected_risk_revenue"
            ),
        )
        .orderBy("rollout_phase")
    )


def with_customer_group(features: DataFrame) -> DataFrame:
    """Add ``customer_group``, labelling each customer as top decile by ``rfm_total`` or remaining 90%."""
    cuts = Cuts("_best_tenth", ("-rfm_total", "customer_id"), (TileEnd(1, 10),))
    customer_group = when(cuts.band() == 1, BEST_TENTH).otherwise(THE_REST)
    return (
        with_cuts(features, [cuts])
        .withColumn("customer_group", customer_group)
        .drop(cuts.name)
    )


def ideal_customer_profile(features: DataFrame) -> DataFrame:
    """Compare the top decile of customers with the rest, including cut-offs for targeting."""
    metrics_df = (
        with_customer_group(features)
        .groupBy("customer_group")
        .agg(
            expr("count(*) AS n"),
            mean("recency", 0).alias("avg_recency_days"),
            mean("frequency", 1).alias("avg_orders"),
            mean("monetary", 0).alias("avg_revenue"),
            mean("tenure_days", 1, per=30).alias("avg_tenure_months"),
            mean("dependency_score", 3).alias("avg_promo_dependency"),
            _return_rate_pct().alias("return_rate_pct"),
            percentage("satisfaction_flag", 0).alias("pct_satisfied"),
            expr("max(recency) AS max_recency_cutoff"),
            expr("min(frequency) AS min_frequency_cutoff"),
            expr("min(monetary) AS min_revenue_cutoff"),
        )
    )
    groups_df = create_literal_df(
        features.sparkSession,
        [(BEST_TENTH,), (THE_REST,)],
        {"customer_group": "string"},
    )
    return groups_df.join(broadcast(metrics_df), "customer_group", "left").fillna(
        {"n": 0}
    )


def segment_priorities(
    features: DataFrame, retention_order: Sequence[str] = RETENTION_ORDER
) -> DataFrame:
    """Profile each segment and rank it by retention spending priority."""
    return (
        features.groupBy("segment")
        .agg(
            _customer_count(),
            round_to_double("min(monetary)", 0).alias("min_revenue"),
            mean("monetary", 0).alias("avg_revenue"),
            round_to_double("max(monetary)", 0).alias("max_revenue"),
            mean("recency", 0).alias("avg_recency"),
            mean("frequency", 1).alias("avg_frequency"),
            mean("dependency_score", 3).alias("avg_dependency"),
            mean("tenure_days", 1, per=365).alias("avg_tenure_years"),
            _return_rate_pct().alias("return_rate_pct"),
            label_position("segment", retention_order).alias("retention_priority"),
        )
        .orderBy("retention_priority", "segment")
    )


def kpi_summary(features: DataFrame) -> DataFrame:
    """Compute business-wide KPIs in one row, weighting all customers equally."""
    return features.agg(
        expr("count(*) AS total_customers"),
        round_to_double("sum(monetary)", 0).alias("total_revenue"),
        mean("monetary", 2).alias("avg_customer_revenue"),
        mean_of_quotients("avg_order_val", 2).alias("avg_order_value"),
        mean("frequency", 1).alias("avg_order_frequency"),
        mean("recency", 0).alias("avg_recency_days"),
        mean("dependency_score", 3).alias("avg_promo_dependency"),
        _return_rate_pct().alias("avg_return_rate_pct"),
        percentage("satisfaction_flag", 1).alias("pct_satisfied_customers"),
        expr("sum(loyal_defa) AS loyal_customers_defa"),
        expr("sum(loyal_defb) AS loyal_customers_defb"),
        percentage("loyal_defa", 1).alias("loyal_pct_defa"),
        percentage("loyal_defb", 1).alias("loyal_pct_defb"),
    )
