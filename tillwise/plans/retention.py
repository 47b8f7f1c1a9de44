"""Queries for retention audiences, campaign assignments and campaign performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.layout import OutputFolder
from tillwise.jobs.mailing import save_send_lists
from tillwise.operators import audiences, campaigns, playbook
from tillwise.operators.profiles import segment_profile
from tillwise.plans import inputs
from tillwise.sources.tables import read_table


def champions_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top customers for the VIP programme."""
    return audiences.champions_list(inputs.features(spark, data_dir))


def winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at-risk customers with their recommended level of win-back effort."""
    return audiences.winback_list(inputs.features(spark, data_dir))


def lost_sunset_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended action for each lost customer."""
    return audiences.lost_sunset_list(inputs.features(spark, data_dir))


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers outside the top decile who are similar to those in it."""
    return audiences.lookalike_audience(inputs.segments(spark, data_dir))


def promo_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to balanced, randomized arms for a no-promotion A/B test."""
    return audiences.promo_test_split(inputs.features(spark, data_dir))


def segment_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's spend and promotion dependency, classified as organic or promotion-driven."""
    profile_df = segment_profile(inputs.features(spark, data_dir))
    return playbook.segment_value_map(
        profile_df, read_table(spark, data_dir, "playbook")
    )


def promo_revenue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion-dependent revenue of each segment."""
    return playbook.promo_revenue_exposure(
        segment_profile(inputs.features(spark, data_dir))
    )


def campaign_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with the campaigns for their segment."""
    return playbook.campaign_assignments(
        inputs.segments(spark, data_dir), read_table(spark, data_dir, "playbook")
    )


def priority_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with the priority rank, action group and urgency of their segment."""
    return playbook.priority_assignments(
        inputs.segments(spark, data_dir), read_table(spark, data_dir, "playbook")
    )


def action_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with the plan steps that apply to their segment."""
    return playbook.action_schedule(
        inputs.segments(spark, data_dir), read_table(spark, data_dir, "plan_steps")
    )


def campaign_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opens, conversions and cost for each campaign and its control group."""
    return campaigns.campaign_outcomes(
        read_table(spark, data_dir, "campaign_events"), inputs.sales(spark, data_dir)
    )


def suppression_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers to exclude from mailing lists, with the suppression reason."""
    events_df = read_table(spark, data_dir, "campaign_events")
    return campaigns.suppression_list(
        inputs.load_segments_with_snapshot(spark, data_dir),
        events_df,
        inputs.sales(spark, data_dir),
    )


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's conversion lift over its control group, and the cost of that lift."""
    return campaigns.campaign_lift(campaign_outcomes(spark, data_dir))


def campaign_send_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each customer's next campaign and save one recipient list per campaign."""
    playbook_df, events_df = (
        read_table(spark, data_dir, name) for name in ("playbook", "campaign_events")
    )
    customers_df = inputs.load_segments_with_snapshot(spark, data_dir)
    sales_df = inputs.sales(spark, data_dir)
    return save_send_lists(
        customers_df,
        playbook_df,
        events_df,
        sales_df,
        OutputFolder.at(spark, output_dir),
    )
