"""Individual transformation steps and chart datasets, for inspecting part of a larger query in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwise import schemas
from tillwise.functions.literals import create_literal_df
from tillwise.jobs.layout import OutputFolder
from tillwise.operators import (
    cleaning,
    features,
    playbook,
    profiles,
    scoring,
    tiled_rfm,
    totals,
)
from tillwise.plans import dashboards, inputs
from tillwise.sources import saved, views
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import read_table, get_table_path


def drop_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines that have a customer ID."""
    return cleaning.drop_anonymous(
        inputs.lines(spark, data_dir).select(*schemas.BASE_LINE_SCHEMA)
    )


def drop_admin_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchandise lines that have a customer ID."""
    return cleaning.drop_admin_codes(drop_anonymous(spark, data_dir))


def flag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a return flag to the merchandise lines."""
    return cleaning.flag_returns(drop_admin_codes(spark, data_dir))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add signed revenue to the flagged lines."""
    return cleaning.line_revenue(flag_returns(spark, data_dir))


def drop_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unpriced lines, keeping returns regardless of price."""
    return cleaning.drop_unpriced(line_revenue(spark, data_dir))


def split_sales_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, units and revenue separately for sales and returns."""
    kinds_df = create_literal_df(spark, [["sale"], ["return"]], {"kind": "string"})
    agg_exprs = [
        "count(customer_id) AS line_count",
        "sum(quantity) AS units",
        "sum(revenue) AS revenue",
    ]
    padded_df = inputs.load_cleaned_lines(spark, data_dir).unionByName(
        kinds_df, allowMissingColumns=True
    )
    return padded_df.groupBy("kind").agg(*map(expr, agg_exprs))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines with standard column names and types, even if the stored schema differs."""
    raw_df = spark.read.parquet(get_table_path(data_dir, "invoice_lines"))
    return cleaning.coerce_types(cleaning.normalize_columns(raw_df)).select(
        *schemas.BASE_LINE_SCHEMA
    )


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of timestamp of the analysis."""
    return totals.snapshot_date(inputs.sales(spark, data_dir))


def recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since each buyer's last purchase."""
    return inputs.load_customer_measures(spark, data_dir).select(
        "customer_id", "last_purchase", "recency"
    )


def tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since each buyer's first purchase."""
    return inputs.load_customer_measures(spark, data_dir).select(
        "customer_id", "first_purchase", "tenure_days"
    )


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's average invoice total."""
    activity_df = totals.customer_activity(inputs.sales(spark, data_dir))
    return totals.avg_order_value(activity_df).select("customer_id", "avg_order_val")


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's returned quantity and return rate."""
    activity_df = totals.customer_activity(inputs.load_cleaned_lines(spark, data_dir))
    return totals.return_rate(totals.buyers(activity_df)).select(
        "customer_id", "return_qty", "return_rate"
    )


def satisfaction_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag repeat buyers with a low return rate."""
    return features.satisfaction_flag(
        inputs.load_customer_measures(spark, data_dir)
    ).select("customer_id", "satisfaction_flag")


def value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's spend and value tier."""
    return features.value_tier(inputs.spend(spark, data_dir)).select(
        "customer_id", "monetary", "value_tier"
    )


def loyal_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag buyers with high spend and low promotion dependency."""
    tiered_df = features.value_tier(inputs.load_customer_measures(spark, data_dir))
    return features.loyal_by_revenue(tiered_df).select("customer_id", "loyal_defa")


def loyal_by_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag buyers with high order frequency and a recent purchase."""
    return features.loyal_by_behaviour(
        inputs.load_customer_measures(spark, data_dir)
    ).select("customer_id", "loyal_defb")


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency and recency score."""
    return scoring.recency_score(inputs.load_customer_measures(spark, data_dir)).select(
        "customer_id", "recency", "r_score"
    )


def frequency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's order count and frequency score."""
    return scoring.frequency_score(
        inputs.load_customer_measures(spark, data_dir)
    ).select("customer_id", "frequency", "f_score")


def monetary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's spend and monetary score."""
    return scoring.monetary_score(inputs.spend(spark, data_dir)).select(
        "customer_id", "monetary", "m_score"
    )


def rfm_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's RFM code and total RFM score."""
    return inputs.segments(spark, data_dir).select(
        "customer_id", "rfm_score", "rfm_total"
    )


def ntile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NTILE buckets and segments of the SQL-only segmentation, without registering a view."""
    return tiled_rfm.ntile_segments(
        materialize(tiled_rfm.rfm_base(inputs.lines(spark, data_dir)), "rfm-base")
    )


def loyalty_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loyal customer count under each definition and the agreement rate between the two."""
    return dashboards.feature_summary(spark, data_dir).select(
        "loyal_a", "loyal_b", "agreement_pct"
    )


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per value tier."""
    return profiles.tier_counts(value_tier(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for customers per segment, including empty segments."""
    return dashboards.segment_overview(spark, data_dir).select(
        "segment", "customers", "customer_share_pct"
    )


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for revenue per segment, sorted by ascending revenue."""
    overview_df = dashboards.segment_overview(spark, data_dir).filter("customers > 0")
    return overview_df.select("segment", "revenue", "revenue_thousands").orderBy(
        "revenue", "segment"
    )


def segment_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data for mean RFM scores per segment."""
    overview_df = dashboards.segment_overview(spark, data_dir).filter("customers > 0")
    return overview_df.select("segment", "mean_r", "mean_f", "mean_m")


def recency_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for recency against revenue."""
    return dashboards.customer_chart_points(spark, data_dir).select(
        "customer_id", "segment", "recency", "log_revenue"
    )


def loyalty_a_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for revenue-based loyalty."""
    points_df = dashboards.customer_chart_points(spark, data_dir)
    return points_df.select("customer_id", "dependency_score", "log_revenue", "label_a")


def loyalty_b_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for behaviour-based loyalty."""
    points_df = dashboards.customer_chart_points(spark, data_dir)
    return points_df.select("customer_id", "recency", "capped_frequency", "label_b")


def retention_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the playbook report without saving it."""
    profile_df = profiles.segment_profile(inputs.features(spark, data_dir))
    return playbook.retention_playbook(
        profile_df, read_table(spark, data_dir, "playbook")
    ).drop("campaigns")


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs of the executive brief without saving it."""
    customers_df = inputs.features(spark, data_dir)
    return playbook.executive_kpis(customers_df, profiles.segment_profile(customers_df))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views for ad hoc SQL and return ``v_rfm``."""
    lines_df = inputs.lines(spark, data_dir)
    views.register_views(features.customer_features(lines_df), lines_df)
    return spark.sql("SELECT * FROM v_rfm")


def write_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the features as CSV and read them back as the raw strings that downstream tools will see."""
    path = OutputFolder.at(spark, output_dir).table("features")
    saved.write_features(inputs.features(spark, data_dir), path)
    return spark.read.csv(path, header=True)


def read_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the features through CSV and return them with their types restored."""
    path = OutputFolder.at(spark, output_dir).table("features")
    saved.write_features(inputs.features(spark, data_dir), path)
    return saved.read_features(spark, path)


def write_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the segment profile as CSV and read it back as the raw strings that downstream tools will see."""
    path = OutputFolder.at(spark, output_dir).table("profile")
    saved.write_profile(
        profiles.segment_profile(inputs.features(spark, data_dir)), path
    )
    return spark.read.csv(path, header=True)


def read_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the segment profile through CSV and return it with its types restored."""
    path = OutputFolder.at(spark, output_dir).table("profile")
    saved.write_profile(
        profiles.segment_profile(inputs.features(spark, data_dir)), path
    )
    return saved.read_profile(spark, path)
