"""End-to-end jobs that read a data directory and write tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.jobs import channels, preparation, publishing, retention
from tillwise.jobs.full_run import run_stages
from tillwise.jobs.layout import OutputFolder
from tillwise.jobs.refresh import FeatureRefresh
from tillwise.plans import inputs
from tillwise.policy import SERVICE_CODES, Policy
from tillwise.sources.csv_exports import find_exports
from tillwise.sources.saved import write_features
from tillwise.sources.tables import read_table, get_table_path
from tillwise.sources.workbooks import DEFAULT_SHEET, find_workbooks

# Proposed change: also read the prior year's sheet, exclude gift wrap, and treat January as a promotion month.
PROPOSED_SETTINGS = preparation.RunSettings(
    (DEFAULT_SHEET, "Prior year"),
    Policy(service_codes=(*SERVICE_CODES, "WRAP"), promo_months=(11, 12, 1)),
)


def workbooks_to_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load workbooks and save the resulting customer features as CSV."""
    return preparation.workbooks_to_features(
        find_workbooks(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


def segment_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the features as CSV, then build and save the segment profiles from that file."""
    outputs = OutputFolder.at(spark, output_dir)
    write_features(inputs.features(spark, data_dir), outputs.table("features"))
    return publishing.save_profile(spark, outputs)


def playbook_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the retention playbook, with each segment's measured size, spend and promotion dependency."""
    outputs = OutputFolder.at(spark, output_dir)
    segment_profile(spark, data_dir, outputs.root)
    return retention.save_playbook_report(
        read_table(spark, data_dir, "playbook"), outputs
    )


def executive_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a one-page summary of headline KPIs and recommended actions."""
    outputs = OutputFolder.at(spark, output_dir)
    segment_profile(spark, data_dir, outputs.root)
    return retention.save_executive_summary(
        read_table(spark, data_dir, "plan_steps"), outputs
    )


def dashboard_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the feature table and the nine dashboard tables derived from it."""
    outputs = OutputFolder.at(spark, output_dir)
    preparation.save_feature_table(inputs.lines(spark, data_dir), outputs)
    return publishing.publish_dashboards(spark, outputs)


def sql_question_pack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the SQL views and save the results of all eleven business queries."""
    features = inputs.features(spark, data_dir).select(*schemas.FEATURES_SCHEMA)
    return publishing.save_business_answers(
        features, inputs.lines(spark, data_dir), OutputFolder.at(spark, output_dir)
    )


def full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all three pipeline stages, from workbooks to reports, and list the outputs."""
    return run_stages(spark, data_dir, OutputFolder.at(spark, output_dir))


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently merge each quarterly batch into the stored totals and publish the rescored features."""
    refresh = FeatureRefresh(spark, OutputFolder.at(spark, output_dir))
    refresh.backfill(inputs.lines(spark, data_dir))
    return refresh.publish()


def all_channel_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a single cleaned ledger of web, store and reseller lines, and reconcile it by channel and month."""
    web_lines = spark.read.parquet(get_table_path(data_dir, "invoice_lines"))
    sources = web_lines, find_workbooks(spark, data_dir), find_exports(spark, data_dir)
    return channels.save_ledger(*sources, OutputFolder.at(spark, output_dir))


def policy_change_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: preparation.RunSettings = PROPOSED_SETTINGS,
) -> DataFrame:
    """Report which customers would change tier, loyalty or segment under the sheets and policy in ``settings``."""
    return preparation.compare_settings(
        find_workbooks(spark, data_dir), OutputFolder.at(spark, output_dir), settings
    )
