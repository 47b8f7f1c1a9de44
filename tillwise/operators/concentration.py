"""Pareto analysis of revenue concentration across customers.

Each function takes a materialized DataFrame with ``customer_id`` and ``monetary`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.functions.exact import ratio
from tillwise.operators.ranking import with_running_aggregates
from tillwise.sources.scratch import materialize


def _with_cumulative_revenue(customers: DataFrame) -> DataFrame:
    return with_running_aggregates(
        customers.select("customer_id", "monetary"),
        order=["-monetary", "customer_id"],
        sums={"rank_no": "1", "cum_revenue": "monetary"},
        totals={"all_customers": "1", "total_revenue": "monetary"},
    )


def pareto_curve(customers: DataFrame) -> DataFrame:
    """Compute the cumulative revenue share at each customer, ranked by descending spend with ties broken by ID."""
    return _with_cumulative_revenue(customers).selectExpr(
        "customer_id",
        "rank_no",
        "monetary",
        "100 * rank_no / all_customers AS cum_pct_customers",
        "100 * try_divide(double(cum_revenue), double(total_revenue)) AS cum_pct_revenue",
    )


def pareto_threshold(customers: DataFrame, revenue_pct: int = 80) -> DataFrame:
    """Compute the minimum number of customers that account for ``revenue_pct`` percent of revenue.

    Both output columns are null if total revenue is not positive.
    """
    return (
        _with_cumulative_revenue(customers)
        .filter(
            f"total_revenue > 0 AND 100 * cum_revenue >= {revenue_pct} * total_revenue"
        )
        .selectExpr(
            "min(rank_no) AS customers_needed",
            "100 * min(rank_no) / min(all_customers) AS pct_customers",
        )
    )


def pareto_with_ties(customers: DataFrame) -> DataFrame:
    """Compute a Pareto curve in which customers with equal spend share the same running total.

    To avoid shuffling all tied customers to one partition, each distinct amount gets a marker row that
    sorts before its customers and holds their combined spend.
    """
    customer_rows = customers.selectExpr(
        "monetary", "customer_id", "1 AS heads", "CAST(0 AS DECIMAL(38, 4)) AS spend"
    )
    marker_rows = (
        customers.groupBy("monetary")
        .count()
        .selectExpr("monetary", "NULL", "0", "monetary * count")
    )
    curve = with_running_aggregates(
        materialize(customer_rows.union(marker_rows), "spend-with-markers"),
        order=["-monetary", "heads", "customer_id"],
        sums={"rank_no": "heads", "cum_revenue": "spend"},
        totals={"all_customers": "heads", "total_revenue": "spend"},
    )
    return (
        curve.filter("heads = 1")
        .orderBy("rank_no")
        .select(
            "customer_id",
            "monetary",
            "cum_revenue",
            "total_revenue",
            ratio("100 * rank_no", "all_customers", 2).alias("pct_customers"),
            ratio("100 * cum_revenue", "total_revenue", 2).alias("pct_revenue"),
        )
    )
