"""Monthly cohort analysis.

Lines are first aggregated to one row per customer and month, so window partition sizes are bounded
by the number of months, regardless of how many lines a customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwise.functions.exact import money_sum
from tillwise.functions.times import month_start

_COHORT_MONTH = "date_format(cohort, 'yyyy-MM') AS cohort_month"
_MONTH_NUMBER = (
    "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS month_number"
)


def _with_cohort(customer_months: DataFrame) -> DataFrame:
    return customer_months.selectExpr(
        "*", "min(month) OVER (PARTITION BY customer_id) AS cohort"
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Count active customers per cohort and month offset. Any raw line counts as activity, including returns."""
    customer_months = (
        lines.filter("customer_id IS NOT NULL AND invoice_date IS NOT NULL")
        .select("customer_id", month_start("invoice_date").alias("month"))
        .distinct()
    )
    return (
        _with_cohort(customer_months)
        .groupBy("cohort", "month")
        .agg(expr("count(*) AS customers"))
        .selectExpr(_COHORT_MONTH, _MONTH_NUMBER, "customers")
        .orderBy("cohort_month", "month_number")
    )


def cohort_revenue(sales: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per customer for each cohort and month, up to the latest sale."""
    monthly_spend = (
        sales.filter("invoice_date IS NOT NULL")
        .groupBy("customer_id", month_start("invoice_date").alias("month"))
        .agg(expr("sum(revenue) AS revenue"))
    )
    cohort_months = (
        _with_cohort(monthly_spend)
        .groupBy("cohort", "month")
        .agg(expr("count(*) AS n"), money_sum("revenue").alias("sold"))
    )
    # Fill gaps: explode each row over the months without sales that follow it.
    gap_filled = cohort_months.selectExpr(
        "*",
        "coalesce(lead(month) OVER (PARTITION BY cohort ORDER BY month) - 1, max(month) OVER ()) AS until",
    ).selectExpr(
        "cohort",
        "n",
        "sold",
        "posexplode(sequence(month, until, INTERVAL '1' MONTH)) AS (gap, month)",
    )
    window_sql = "OVER (PARTITION BY cohort ORDER BY month)"
    return (
        gap_filled.selectExpr(
            "*", "if(gap = 0, n, 0) AS buyers", "if(gap = 0, sold, 0) AS revenue"
        )
        .selectExpr(
            "*",
            f"first(buyers) {window_sql} AS cohort_size",
            f"sum(revenue) {window_sql} AS cum_revenue",
        )
        .selectExpr(
            _COHORT_MONTH,
            _MONTH_NUMBER,
            "cohort_size",
            "buyers",
            "buyers / cohort_size AS retention_rate",
            "revenue",
            "double(cum_revenue) / cohort_size AS cum_revenue_per_customer",
        )
        .orderBy("cohort_month", "month_number")
    )


def growth_accounting(sales: DataFrame) -> DataFrame:
    """Count each month's new, retained and won-back buyers, and the previous month's buyers who lapsed.

    The month-over-month change in buyers equals ``new_buyers + won_back - lapsed``.
    """
    activity = sales.filter("invoice_date IS NOT NULL").select(
        "customer_id", month_start("invoice_date").alias("month")
    )
    counts = (
        activity.distinct()
        .selectExpr(
            "month",
            "months_between(month, lag(month) OVER (PARTITION BY customer_id ORDER BY month)) AS gap",
        )
        .selectExpr(
            "gap",
            "stack(2, month, true, add_months(month, 1), false) AS (month, bought)",
        )
        .groupBy("month")
        .agg(
            expr("count_if(bought) AS buyers"),
            expr("count_if(bought AND gap IS NULL) AS new_buyers"),
            expr("count_if(bought AND gap = 1) AS retained"),
            expr("count_if(bought AND gap > 1) AS won_back"),
            expr("count_if(NOT bought) - count_if(bought AND gap = 1) AS lapsed"),
        )
    )
    # Drop the month after the latest sale: it has no data yet, so its lapsed count is not meaningful.
    return (
        counts.selectExpr("*", "max(month) OVER () AS ahead")
        .filter("month < ahead")
        .drop("ahead")
        .orderBy("month")
    )
