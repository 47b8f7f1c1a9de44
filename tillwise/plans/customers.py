"""Customer-level queries: totals, flags, scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.layout import OutputFolder
from tillwise.jobs.preparation import save_feature_table
from tillwise.operators import features, markets, scoring, sketches, tiled_rfm, totals
from tillwise.plans import inputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import read_table


def customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the feature table: behaviour, loyalty, scores and segment of every buyer."""
    return save_feature_table(
        inputs.lines(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's first and last purchase, order, unit and product counts, and spend."""
    return inputs.load_customer_measures(spark, data_dir).select(
        "customer_id",
        "snapshot",
        "first_purchase",
        "last_purchase",
        "recency",
        "tenure_days",
        "frequency",
        "n_items",
        "total_qty",
        "monetary",
        "avg_order_val",
    )


def return_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's return rate and satisfaction flag."""
    return features.satisfaction_flag(
        inputs.load_customer_measures(spark, data_dir)
    ).selectExpr(
        "customer_id",
        "return_qty",
        "return_rate",
        "return_rate_limit AS p75",
        "satisfaction_flag",
    )


def promo_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each buyer's orders placed in promotion months."""
    activity = totals.customer_activity(inputs.sales(spark, data_dir))
    return totals.promo_dependency(activity).select(
        "customer_id", "n_orders", "promo_orders", "dependency_score"
    )


def tier_and_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's value tier and their revenue-based and behaviour-based loyalty flags."""
    return inputs.features(spark, data_dir).select(
        "customer_id", "value_tier", "loyal_defa", "loyal_defb"
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quintile scores for recency, frequency and spend."""
    return inputs.segments(spark, data_dir).select(
        "customer_id", *scoring.SCORE_COLUMNS, "rfm_score", "rfm_total"
    )


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's segment and the number of the matching rule."""
    return inputs.load_segments_with_snapshot(spark, data_dir).select(
        "customer_id", "rule_no", "segment"
    )


def rule_table_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer a segment under every rule set in the ``segment_rules`` table."""
    return scoring.rule_table_segments(
        inputs.segments(spark, data_dir), read_table(spark, data_dir, "segment_rules")
    )


def country_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment buyers by their rank within their home country."""
    return markets.country_segments(inputs.sales(spark, data_dir))


def approx_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment buyers using approximate quintiles."""
    segmented = scoring.assign_segments(
        sketches.approx_rfm_scores(scoring.rfm_measures(inputs.sales(spark, data_dir)))
    )
    return segmented.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        *scoring.SCORE_COLUMNS,
        "segment",
    )


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and spend using the simplified rules of the SQL-only segmentation."""
    return tiled_rfm.rfm_base(inputs.lines(spark, data_dir))


def sql_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL-only NTILE segmentation into five segments. Also registers the ``rfm_base`` temp view."""
    rfm = materialize(rfm_base(spark, data_dir), "rfm-base")
    rfm.createOrReplaceTempView("rfm_base")
    return tiled_rfm.ntile_segments(rfm)


def scoring_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the main segments against the SQL-only segments."""
    return tiled_rfm.scoring_agreement(
        inputs.segments(spark, data_dir), sql_rfm_segments(spark, data_dir)
    )
