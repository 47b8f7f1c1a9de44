"""Discount analysis against catalogue list prices, and product return rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from tillwise.functions.exact import money_sum
from tillwise.functions.times import month_label
from tillwise.operators.cleaning import IS_RETURN, IS_SALE
from tillwise.operators.joins import broadcast_if_small, salted_join

IS_DISCOUNTED = "unit_price < list_price"

# Maximum discount percentage that the playbook allows for each segment.
DISCOUNT_CEILINGS = {
    "Champions": 0,
    "Loyal Customers": 0,
    "Potential Loyalists": 10,
    "New Customers": 10,
    "Promising": 0,
    "At Risk": 15,
    "Can't Lose Them": 20,
    "Need Attention": 10,
    "Lost": 20,
}


def get_sales_with_list_price(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's ``list_price`` to sales, dropping rows without a unit price or a list price."""
    list_prices = broadcast_if_small(
        products.filter("list_price IS NOT NULL").select("stock_code", "list_price")
    )
    return sales.filter("unit_price IS NOT NULL").join(list_prices, "stock_code")


def discount_reliance(
    features: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare actual discount usage with the calendar-based dependency score for each segment.

    Only sales with a unit price and a list price are included. ``discounted_share`` is the fraction of their
    revenue from lines sold below list price, and ``discount_given`` is the total discount on those lines.
    """
    customer_discounts = (
        get_sales_with_list_price(sales, products)
        .groupBy("customer_id")
        .agg(
            money_sum("revenue").alias("revenue"),
            money_sum("revenue", IS_DISCOUNTED).alias("discounted_revenue"),
            money_sum("quantity * (list_price - unit_price)", IS_DISCOUNTED).alias(
                "discount_given"
            ),
        )
    )
    return (
        features.join(customer_discounts, "customer_id", "left")
        .groupBy("segment")
        .agg(
            expr("count(*) AS customers"),
            expr("count_if(2 * discounted_revenue > revenue) AS mostly_discounted"),
            expr("avg(dependency_score) AS avg_dependency"),
            expr(
                "try_divide(double(sum(discounted_revenue)), double(sum(revenue))) AS discounted_share"
            ),
            money_sum("discount_given").alias("discount_given"),
        )
    )


def discount_ceiling_audit(
    history: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    ceilings: Mapping[str, int] = DISCOUNT_CEILINGS,
) -> DataFrame:
    """Count sales that exceed the segment's discount ceiling and sum the excess discount, per month and segment.

    A point-in-time join to ``history`` gives the customer's segment on the sale date; sales before their first
    history row are excluded. To tolerate price rounding, a breach must be at least 0.01 below the minimum
    allowed price.
    """
    dated_sales = get_sales_with_list_price(sales, products).filter(
        "invoice_date IS NOT NULL"
    )
    priced_sales = dated_sales.select(
        "customer_id", "invoice_date", "quantity", "unit_price", "list_price"
    )
    ceiling = map_from_arrays(lit(list(ceilings)), lit(list(ceilings.values())))[
        col("segment")
    ]
    shortfall = (
        "CAST(list_price * (100 - ceiling_pct) AS DECIMAL(21, 4)) * 0.01 - unit_price"
    )
    breach_filter = "FILTER (WHERE shortfall >= 0.01)"
    return (
        salted_join(
            priced_sales, history.withColumn("ceiling_pct", ceiling), "customer_id"
        )
        .filter(
            "date(invoice_date) >= valid_from AND (valid_to IS NULL OR date(invoice_date) < valid_to)"
        )
        .withColumn("shortfall", expr(shortfall))
        .groupBy(
            month_label("invoice_date").alias("trade_month"), "segment", "ceiling_pct"
        )
        .agg(
            expr("count(*) AS sale_rows"),
            expr(f"count(*) {breach_filter} AS breach_rows"),
            expr(
                "count(DISTINCT if(shortfall >= 0.01, customer_id, NULL)) AS breach_customers"
            ),
            expr(
                f"CAST(coalesce(sum(quantity * shortfall) {breach_filter}, 0) AS DECIMAL(38, 6)) AS excess_discount"
            ),
        )
    )


def product_returns(cleaned_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the ratio of units returned to units sold for each catalogue product with activity, and its category."""
    product_units = cleaned_lines.groupBy("stock_code").agg(
        expr(f"sum(if({IS_SALE}, quantity, 0)) AS units_sold"),
        expr(f"abs(sum(if({IS_RETURN}, coalesce(quantity, 0), 0))) AS units_returned"),
    )
    category_window = "OVER (PARTITION BY category)"
    return product_units.join(products, "stock_code").selectExpr(
        "stock_code",
        "category",
        "units_sold",
        "units_returned",
        "try_divide(units_returned, units_sold) AS return_ratio",
        f"try_divide(sum(units_returned) {category_window}, sum(units_sold) {category_window}) AS category_ratio",
    )
