"""Queries for dashboard metrics and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import concentration, distributions, profiles, sketches
from tillwise.operators.features import value_tier
from tillwise.plans import inputs


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feature table in a single row."""
    return profiles.feature_summary(inputs.features(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for the overview dashboard."""
    return profiles.overview_kpis(inputs.features(spark, data_dir))


def segment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count, revenue and mean scores for all nine segments."""
    return profiles.segment_overview(inputs.segments(spark, data_dir))


def rf_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by recency and frequency score."""
    return profiles.rf_density(inputs.segments(spark, data_dir))


def customer_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's coordinates for the three scatter plots."""
    return distributions.customer_chart_points(inputs.features(spark, data_dir))


def dependency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of promotion dependency for each value tier."""
    return distributions.dependency_histogram(
        value_tier(inputs.behaviour(spark, data_dir))
    )


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of order counts, along with the median."""
    return distributions.frequency_histogram(inputs.order_counts(spark, data_dir))


def revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outliers of log revenue for the four key segments."""
    return distributions.revenue_box_stats(inputs.segments(spark, data_dir))


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto curve of cumulative revenue by customer."""
    return concentration.pareto_curve(inputs.spend(spark, data_dir))


def pareto_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest share of customers that accounts for 80% of revenue."""
    return concentration.pareto_threshold(inputs.spend(spark, data_dir))


def pareto_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Pareto curve in which customers with equal spend share a running total."""
    return concentration.pareto_with_ties(inputs.spend(spark, data_dir))


def approx_feature_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the percentile thresholds for scores, tiers and flags."""
    return sketches.approx_feature_cutpoints(inputs.behaviour(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers over trailing 30-day and 90-day windows for each day with sales."""
    return sketches.approx_active_customers(inputs.sales(spark, data_dir))
