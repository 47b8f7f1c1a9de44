"""Order sequencing, repeat purchase metrics and lifecycle triggers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from tillwise.functions.exact import money_sum
from tillwise.functions.literals import collect_as_literals
from tillwise.functions.times import elapsed_days, month_label
from tillwise.operators.cuts import group_percentiles
from tillwise.operators.joins import broadcast_if_small, salted_join
from tillwise.operators.ranking import with_running_aggregates
from tillwise.operators.totals import snapshot_date
from tillwise.sources.scratch import materialize


def aggregate_orders(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per customer and invoice number, using the earliest sale as the order time."""
    return (
        sales.filter("invoice_no IS NOT NULL")
        .groupBy("customer_id", "invoice_no")
        .agg(
            expr("min(invoice_date) AS order_time"),
            money_sum("revenue").alias("order_value"),
        )
        .filter("order_time IS NOT NULL")
    )


def get_first_order_times(orders: DataFrame, max_orders: int) -> DataFrame:
    """Collect the timestamps of each customer's earliest orders, up to ``max_orders``, into ``first_times``.

    Spark applies the window limit within each partition before the shuffle, so large accounts do not cause skew.
    """
    return (
        orders.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY customer_id ORDER BY order_time) AS order_no",
        )
        .filter(col("order_no") <= max_orders)
        .groupBy("customer_id")
        .agg(expr("sort_array(collect_list(order_time)) AS first_times"))
    )


def customer_orders(sales: DataFrame) -> DataFrame:
    """Aggregate sales to orders, numbered per customer, with days since the previous order and cumulative spend."""
    return with_running_aggregates(
        materialize(aggregate_orders(sales), "orders"),
        by=["customer_id"],
        order=["order_time", "invoice_no"],
        sums={"order_no": "1", "running_value": "order_value"},
        highest_before={"previous_time": "order_time"},
    ).select(
        "customer_id",
        "invoice_no",
        "order_no",
        "order_time",
        "order_value",
        elapsed_days("previous_time", "order_time").alias("gap_days"),
        "running_value",
    )


def repeat_purchase_kpis(
    sales: DataFrame, windows: Sequence[int] = (30, 90)
) -> DataFrame:
    """Compute repeat order rates, retention and median days to second order per monthly first-order cohort.

    N-day retention only includes customers whose first order was at least N days before the latest
    order in the dataset.
    """
    orders = materialize(aggregate_orders(sales).drop("order_value"), "orders")
    first_orders = get_first_order_times(orders, 3).select(
        "customer_id",
        month_label("first_times[0]").alias("cohort_month"),
        expr("first_times[0] AS first_time"),
        expr("size(first_times) AS orders"),
        elapsed_days("first_times[0]", "get(first_times, 1)").alias("days_to_second"),
    )
    customers = materialize(first_orders, "first-orders")
    retention_aggs = []
    for days in windows:
        is_eligible = f"first_time + INTERVAL '{days}' DAY <= latest"
        retention_aggs += [
            expr(f"count_if({is_eligible}) AS eligible_{days}"),
            expr(
                f"avg(if(days_to_second <= {days}, 1, 0)) FILTER (WHERE {is_eligible}) AS retention_{days}"
            ),
        ]
    rates = (
        customers.withColumns(
            collect_as_literals(orders.selectExpr("max(order_time) AS latest"))
        )
        .groupBy("cohort_month")
        .agg(
            expr("count(*) AS customers"),
            expr("avg(int(orders >= 2)) AS second_order_rate"),
            expr("avg(int(orders >= 3)) AS third_order_rate"),
            *retention_aggs,
        )
    )
    medians = group_percentiles(
        customers,
        ("days_to_second", "customer_id"),
        {"median_days_to_second": 50},
        by=["cohort_month"],
    )
    return rates.join(medians, "cohort_month", "left").orderBy("cohort_month")


def _order_stats_by_segment(
    customers: DataFrame, sales: DataFrame, recent_days: int, repeat_orders: int
) -> DataFrame:
    """Compute the repeat buyer count, median days between orders and order value growth per segment with orders."""
    since = collect_as_literals(
        customers.selectExpr(f"max(snapshot) - INTERVAL '{recent_days}' DAY AS since")
    )["since"]
    orders = customer_orders(sales).withColumn("recent", col("order_time") >= since)
    orders = materialize(
        orders.select("customer_id", "order_no", "order_value", "gap_days", "recent"),
        "order-gaps",
    )
    orders = salted_join(
        orders,
        materialize(customers.select("customer_id", "segment"), "segments"),
        "customer_id",
    )

    def avg_order_value(condition: str) -> str:
        return f"double(sum(spend) FILTER (WHERE {condition})) / sum(orders) FILTER (WHERE {condition})"

    segment_stats = (
        orders.groupBy("segment", "customer_id", "recent")
        .agg(expr("count(*) AS orders"), expr("sum(order_value) AS spend"))
        .groupBy("segment")
        .agg(
            expr(f"count_if(recent AND orders >= {repeat_orders}) AS repeaters"),
            expr(
                f"try_divide({avg_order_value('recent')}, {avg_order_value('NOT recent')}) - 1 AS order_value_growth"
            ),
        )
    )
    sort_keys = ("gap_days", "xxhash64(customer_id, order_no)")
    return segment_stats.join(
        group_percentiles(orders, sort_keys, {"median_gap_days": 50}, by=["segment"]),
        "segment",
        "left",
    )


def segment_order_habits(
    customers: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    recent_days: int = 365,
    repeat_orders: int = 3,
) -> DataFrame:
    """Compute repeat rate, median days between orders, order value growth and category breadth per segment.

    ``customers`` must include ``segment`` and ``snapshot``. A repeat buyer placed at least ``repeat_orders``
    orders in the last ``recent_days``. Growth compares that period's average order value with all earlier orders.
    """
    categories = broadcast_if_small(products.select("stock_code", "category"))
    category_counts = (
        sales.join(categories, "stock_code")
        .groupBy("customer_id")
        .agg(expr("count(DISTINCT category) AS n"))
    )
    return (
        customers.join(category_counts, "customer_id", "left")
        .groupBy("segment")
        .agg(
            expr("count(*) AS customers"),
            expr("avg(coalesce(n, 0)) AS category_breadth"),
        )
        .join(
            _order_stats_by_segment(customers, sales, recent_days, repeat_orders),
            "segment",
            "left",
        )
        .selectExpr(
            "segment",
            "customers",
            "coalesce(repeaters, 0) / customers AS repeat_rate",
            "median_gap_days",
            "order_value_growth",
            "category_breadth",
        )
    )


def lifecycle_triggers(
    sales: DataFrame,
    welcome_days: Sequence[int] = (1, 3, 7, 14, 21),
    nudge_days: int = 14,
    anniversary_months: Sequence[int] = (6, 12),
) -> DataFrame:
    """Return each customer's lifecycle email triggers due by the snapshot, with the order count at each due time.

    The ``second_purchase`` reminder is omitted for customers who had already ordered again by its due time.
    """
    due_times = {
        **{
            f"welcome_{days}": f"first_times[0] + INTERVAL '{days}' DAY"
            for days in welcome_days
        },
        "second_purchase": f"first_times[0] + INTERVAL '{nudge_days}' DAY",
        **{
            f"anniversary_{months}": f"first_times[0] + INTERVAL '{months}' MONTH"
            for months in anniversary_months
        },
        "tenth_order": "get(first_times, 9)",
    }
    orders = materialize(aggregate_orders(sales).drop("order_value"), "orders")
    schedules = get_first_order_times(orders, 10).selectExpr(
        "customer_id",
        *[f"{due_at} AS {trigger}" for trigger, due_at in due_times.items()],
    )
    trigger_structs = ", ".join(
        f"struct('{name}' AS trigger_name, max({name}) AS due_at, count_if(order_time <= {name}) AS orders_so_far)"
        for name in due_times
    )
    return (
        salted_join(orders, materialize(schedules, "schedules"), "customer_id")
        .groupBy("customer_id")
        .agg(expr(f"array({trigger_structs}) AS triggers"))
        .select("customer_id", inline("triggers"))
        .filter(col("due_at") <= collect_as_literals(snapshot_date(sales))["snapshot"])
        .filter("trigger_name != 'second_purchase' OR orders_so_far = 1")
    )
