"""Product recommendations: the top-ranked products in a category that a customer has not yet purchased."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, row_number, struct

from tillwise.functions.exact import money_sum
from tillwise.functions.literals import collect_as_literals
from tillwise.functions.times import to_micros
from tillwise.operators.joins import broadcast_if_small, prefilter_by_keys
from tillwise.sources.scratch import materialize


def rank_products_by_category(
    products: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, each product's rank within its ``category`` by ``order``, breaking ties by stock code."""
    category_window = Window.partitionBy("category").orderBy(*order, "stock_code")
    return broadcast_if_small(
        materialize(
            products.withColumn("place", row_number().over(category_window)), "shelves"
        )
    )


def summarize_category_ownership(
    owned: DataFrame, ranked_products: DataFrame, picks: int
) -> DataFrame:
    """Count owned products per customer and category, and how many rank ahead of each pick (``skips``).

    This avoids joining customers to every product in a category. The rank of the n-th unowned product is
    n plus the number of owned products with fewer than n unowned ones ahead of them, so only the owned
    rows are needed. ``owned`` must be unique on ``customer_id`` and ``stock_code``.
    """
    skip_exprs = ", ".join(
        f"count_if(free_before < {pick_no})" for pick_no in range(1, picks + 1)
    )
    return (
        owned.select("customer_id", "stock_code")
        .join(ranked_products, "stock_code")
        .selectExpr(
            "*",
            "place - row_number() OVER (PARTITION BY customer_id, category ORDER BY place) AS free_before",
        )
        .groupBy("customer_id", "category")
        .agg(expr("count(*) AS owned"), expr(f"array({skip_exprs}) AS skips"))
    )


def pick_unowned_products(
    ownership: DataFrame, ranked_products: DataFrame, picks: int
) -> DataFrame:
    """Return the top ``picks`` unowned products per ``ownership`` row, padded with nulls if there are too few."""
    return (
        ownership.selectExpr("*", f"explode(sequence(1, {picks})) AS pick_no")
        .selectExpr("*", "pick_no + coalesce(skips[pick_no - 1], 0) AS place")
        .join(ranked_products, ["category", "place"], "left")
    )


def _pick_unowned_for_requests(
    requests: DataFrame, ranked_products: DataFrame, owned: DataFrame, picks: int
) -> DataFrame:
    ownership = requests.join(
        summarize_category_ownership(owned, ranked_products, picks),
        ["customer_id", "category"],
        "left",
    )
    return pick_unowned_products(ownership, ranked_products, picks)


def _get_segment_purchases(
    customers: DataFrame, segment: str, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate the segment's purchases by customer and product, excluding products without a category."""
    categories = broadcast_if_small(
        products.filter("category IS NOT NULL").select("stock_code", "category")
    )
    members = materialize(
        customers.filter(col("segment") == segment).select("customer_id"), "members"
    )
    purchases = (
        prefilter_by_keys(sales, members)
        .join(categories, "stock_code")
        .groupBy("customer_id", "category", "stock_code")
        .agg(expr("max(invoice_date) AS last_bought"), expr("sum(revenue) AS revenue"))
        .join(members, "customer_id")
    )
    return materialize(purchases, "segment-purchases")


def reactivation_picks(
    customers: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    segment: str = "At Risk",
    picks: int = 3,
) -> DataFrame:
    """Recommend the newest unowned products in each customer's most recently purchased category.

    Only products launched by the snapshot date qualify. ``customers`` must include ``segment`` and ``snapshot``.
    """
    purchases = _get_segment_purchases(customers, segment, sales, products)
    last_categories = (
        purchases.filter("last_bought IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.min(struct(-to_micros("last_bought"), "category"))["category"].alias(
                "category"
            )
        )
    )
    as_of_date = collect_as_literals(
        customers.selectExpr("date(max(snapshot)) AS today")
    )["today"]
    launched_products = products.filter(col("launched_on") <= as_of_date).select(
        "category", "stock_code", "launched_on"
    )
    return (
        _pick_unowned_for_requests(
            last_categories,
            rank_products_by_category(launched_products, [desc("launched_on")]),
            purchases,
            picks,
        )
        .filter("stock_code IS NOT NULL")
        .select("customer_id", "pick_no", "category", "stock_code", "launched_on")
    )


def category_upsell(
    customers: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    segment: str = "Loyal Customers",
) -> DataFrame:
    """Return each customer's top category by spend, and the unowned premium product in it with the most buyers."""
    purchases = _get_segment_purchases(customers, segment, sales, products)
    top_categories = (
        purchases.groupBy("customer_id", "category")
        .agg(money_sum("revenue").alias("category_revenue"))
        .groupBy("customer_id")
        .agg(expr("min(struct(-category_revenue, category, category_revenue)) AS best"))
        .select("customer_id", "best.category", "best.category_revenue")
    )
    premium_products = products.filter("price_tier = 'premium'").select(
        "category", "stock_code"
    )
    buyer_counts = (
        sales.join(broadcast_if_small(premium_products), "stock_code")
        .groupBy("stock_code")
        .agg(expr("count(DISTINCT customer_id) AS buyers"))
    )
    ranked_products = rank_products_by_category(
        premium_products.join(buyer_counts, "stock_code", "left"),
        [desc_nulls_last("buyers")],
    )
    return _pick_unowned_for_requests(
        top_categories, ranked_products, purchases, picks=1
    ).select(*top_categories.columns, "stock_code")
