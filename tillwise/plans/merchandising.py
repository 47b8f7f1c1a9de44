"""Merchandising queries: product offers, market basket analysis, pricing and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets, bundles, families, offers, pricing, returns
from tillwise.plans import inputs, lifecycle
from tillwise.sources.tables import read_table


def reactivation_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three new products to each at-risk customer from their last purchased category."""
    products = read_table(spark, data_dir, "products")
    return offers.reactivation_picks(
        inputs.load_segments_with_snapshot(spark, data_dir),
        inputs.sales(spark, data_dir),
        products,
    )


def category_upsell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loyal customer's top category and recommend a premium product from it."""
    products = read_table(spark, data_dir, "products")
    return offers.category_upsell(
        inputs.load_segments_with_snapshot(spark, data_dir),
        inputs.sales(spark, data_dir),
        products,
    )


def complementary_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three products most often bought with each product."""
    return baskets.complementary_products(inputs.sales(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return families.product_families(inputs.sales(spark, data_dir))


def starter_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets that span multiple product categories."""
    return bundles.starter_bundles(
        inputs.sales(spark, data_dir), read_table(spark, data_dir, "products")
    )


def discount_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure actual discount usage per segment to validate the calendar-based dependency score."""
    products = read_table(spark, data_dir, "products")
    return pricing.discount_reliance(
        inputs.features(spark, data_dir), inputs.sales(spark, data_dir), products
    )


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's return rate with that of its category."""
    return pricing.product_returns(
        inputs.load_cleaned_lines(spark, data_dir),
        read_table(spark, data_dir, "products"),
    )


def discount_ceiling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by month, sales discounted above the ceiling for the customer's segment at the time of sale."""
    history = lifecycle.segment_history(spark, data_dir)
    products = read_table(spark, data_dir, "products")
    return pricing.discount_ceiling_audit(
        history, inputs.sales(spark, data_dir), products
    )


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returned units to their original purchases in LIFO order."""
    return returns.return_matching(inputs.load_cleaned_lines(spark, data_dir))
