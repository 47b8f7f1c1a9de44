"""Per-customer aggregates of cleaned invoice lines, and the measures derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillwise.functions.exact import money_sum
from tillwise.functions.literals import collect_as_literals
from tillwise.functions.times import add_days, full_days_between
from tillwise.operators.cleaning import IS_RETURN, IS_SALE
from tillwise.policy import DEFAULT_POLICY, Policy

# Added to the denominators of the return rate and dependency score. Affects rounding: 3/32 gives 0.0937, not 0.0938.
RATE_EPSILON = 1e-9


def is_promo_month(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return whether ``invoice_date`` falls in a promotion month, or null if the date is null."""
    return expr("month(invoice_date)").isin(*policy.promo_months)


def customer_activity(
    cleaned_lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate sales and returns into one row of sums and counts per customer.

    Lines are pre-aggregated by invoice. This mitigates skew by spreading large accounts across tasks,
    and replaces distinct invoice counts with plain counts.
    """
    invoices = (
        cleaned_lines.withColumn("promoted", is_promo_month(policy))
        .groupBy("customer_id", "invoice_no", "kind")
        .agg(
            expr("count(*) AS line_count"),
            expr("min(invoice_date) AS first_time"),
            expr("max(invoice_date) AS last_time"),
            expr("sum(quantity) AS quantity"),
            expr("sum(revenue) AS revenue"),
            expr("bool_or(promoted) AS promoted"),
        )
    )
    return invoices.groupBy("customer_id").agg(
        expr(f"sum(if({IS_SALE}, line_count, 0)) AS sale_rows"),
        expr(f"sum(if({IS_RETURN}, line_count, 0)) AS return_rows"),
        expr(f"min(if({IS_SALE}, first_time, NULL)) AS first_purchase"),
        expr(f"max(if({IS_SALE}, last_time, NULL)) AS last_purchase"),
        expr(f"count(if({IS_SALE}, invoice_no, NULL)) AS frequency"),
        expr(f"count(if({IS_SALE} AND promoted, invoice_no, NULL)) AS promo_orders"),
        expr(f"sum(if({IS_SALE}, quantity, 0)) AS total_qty"),
        expr(f"sum(if({IS_RETURN}, coalesce(quantity, 0), 0)) AS signed_return_qty"),
        money_sum("revenue", IS_SALE).alias("monetary"),
        money_sum("revenue", f"{IS_SALE} AND invoice_no IS NOT NULL").alias(
            "invoiced_revenue"
        ),
    )


def buyers(activity: DataFrame) -> DataFrame:
    """Filter out customers who have returns but no sales."""
    return activity.filter("sale_rows > 0")


def customer_spend(sales: DataFrame) -> DataFrame:
    """Compute only ``monetary`` per customer, for queries that need no other feature."""
    return sales.groupBy("customer_id").agg(money_sum("revenue").alias("monetary"))


def rfm_totals(sales: DataFrame) -> DataFrame:
    """Compute only the aggregates required for RFM scoring."""
    return customer_activity(sales).selectExpr(
        "customer_id", "last_purchase", "frequency", "monetary"
    )


def with_item_counts(customers: DataFrame, cleaned_lines: DataFrame) -> DataFrame:
    """Add ``n_items``, the number of distinct products bought.

    This is the only feature whose shuffle is nearly as large as the input lines. It is added with a
    left join on a unique key, so Catalyst eliminates the join when a query does not read the column.
    """
    item_counts = (
        cleaned_lines.filter(IS_SALE)
        .groupBy("customer_id")
        .agg(expr("count(DISTINCT stock_code) AS n_items"))
    )
    return customers.join(item_counts, "customer_id", "left")


def snapshot_date(df: DataFrame, timestamp_col: str = "invoice_date") -> DataFrame:
    """Return a single row with ``snapshot``, the as-of time of the analysis: 24 hours after the latest sale."""
    return df.agg(add_days(f"max({timestamp_col})", 1).alias("snapshot"))


def with_snapshot(df: DataFrame, timestamp_col: str = "last_purchase") -> DataFrame:
    """Add the dataset-wide ``snapshot`` as a literal column."""
    return df.withColumns(collect_as_literals(snapshot_date(df, timestamp_col)))


def recency(customers: DataFrame) -> DataFrame:
    """Add ``recency``: whole days from the last purchase to the snapshot."""
    return customers.withColumn(
        "recency", full_days_between("last_purchase", "snapshot")
    )


def tenure(customers: DataFrame) -> DataFrame:
    """Add ``tenure_days``: whole days from the first purchase to the snapshot."""
    return customers.withColumn(
        "tenure_days", full_days_between("first_purchase", "snapshot")
    )


def avg_order_value(customers: DataFrame) -> DataFrame:
    """Add ``avg_order_val``. Sales without an invoice number are not part of any order and are excluded."""
    return customers.withColumn(
        "avg_order_val", expr("try_divide(double(invoiced_revenue), frequency)")
    )


def return_rate(customers: DataFrame) -> DataFrame:
    """Add ``return_qty`` and ``return_rate``, the returned share of all units sold and returned."""
    return_qty_sql = "abs(signed_return_qty)"
    rate_sql = f"{return_qty_sql} / (total_qty + {return_qty_sql} + {RATE_EPSILON}D)"
    return customers.withColumns(
        {"return_qty": expr(return_qty_sql), "return_rate": expr(rate_sql)}
    )


def promo_dependency(customers: DataFrame) -> DataFrame:
    """Add ``n_orders`` and ``dependency_score``, the share of orders placed in promotion months."""
    score_sql = f"rint(promo_orders / (frequency + {RATE_EPSILON}D) * 10000) / 10000"
    return customers.withColumns(
        {"n_orders": expr("frequency"), "dependency_score": expr(score_sql)}
    )


def customer_measures(activity: DataFrame) -> DataFrame:
    """Filter a materialized ``customer_activity`` table to buyers and add all measures that need no ranking."""
    return (
        with_snapshot(buyers(activity))
        .transform(recency)
        .transform(tenure)
        .transform(avg_order_value)
        .transform(return_rate)
        .transform(promo_dependency)
    )
