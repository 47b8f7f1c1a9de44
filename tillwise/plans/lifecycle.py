"""Customer lifecycle queries: orders, cohorts and segment transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.history import SegmentHistory
from tillwise.jobs.layout import OutputFolder
from tillwise.operators import cohorts, movement, orders, reviews
from tillwise.plans import inputs
from tillwise.sources.tables import read_table


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order sequence, with time between orders and cumulative spend."""
    return orders.customer_orders(inputs.sales(spark, data_dir))


def repeat_purchase_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute second-order and third-order rates and early retention for each cohort."""
    return orders.repeat_purchase_kpis(inputs.sales(spark, data_dir))


def segment_order_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat rate, time between orders, order growth and category breadth per segment."""
    products = read_table(spark, data_dir, "products")
    return orders.segment_order_habits(
        inputs.load_segments_with_snapshot(spark, data_dir),
        inputs.sales(spark, data_dir),
        products,
    )


def lifecycle_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's trigger dates for welcome emails, the nudge, anniversaries and the tenth order."""
    return orders.lifecycle_triggers(inputs.sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly cohort's active customers in each subsequent month."""
    return cohorts.cohort_retention(inputs.lines(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue per customer for each purchase cohort."""
    return cohorts.cohort_revenue(inputs.sales(spark, data_dir))


def segment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill or incrementally update the stored quarterly history of customer segments."""
    return SegmentHistory(spark, OutputFolder.at(spark, output_dir)).update(
        inputs.sales(spark, data_dir)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment transitions over the last 90 days."""
    return movement.segment_migration(inputs.sales(spark, data_dir))


def segment_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the segment mix over the next two years, assuming the last 90 days' transition rates hold."""
    return movement.segment_mix_projection(segment_migration(spark, data_dir))


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed buyers per month."""
    return cohorts.growth_accounting(inputs.sales(spark, data_dir))


def success_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four success metrics of the 90-day review with their targets and prior-period values."""
    return reviews.success_scorecard(inputs.sales(spark, data_dir))


def winback_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count at-risk customers who reactivate, reorder within 90 days, and then pay full price."""
    products = read_table(spark, data_dir, "products")
    return reviews.winback_retention(
        segment_history(spark, data_dir), inputs.sales(spark, data_dir), products
    )
