"""Business analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import correlations, questions
from tillwise.plans import inputs


def loyalty_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loyal and discount-driven customers under both loyalty definitions."""
    return questions.loyalty_classes(inputs.features(spark, data_dir))


def loyal_revenue_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers who meet the revenue-based loyalty definition into spend quintiles."""
    return questions.loyal_revenue_quintiles(inputs.features(spark, data_dir))


def value_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer behaviour by value tier."""
    return questions.value_tier_profile(inputs.features(spark, data_dir))


def high_value_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify high-value customers who show signs of churn."""
    return questions.high_value_warnings(inputs.features(spark, data_dir))


def country_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each country's demand as organic or promotion-driven."""
    return questions.country_demand(
        inputs.features(spark, data_dir), inputs.lines(spark, data_dir)
    )


def country_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 countries that best combine high spend with low promotion dependency."""
    return questions.country_opportunity(
        inputs.features(spark, data_dir), inputs.lines(spark, data_dir)
    )


def promo_sunset_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to end, reduce or keep promotions for each segment and tier."""
    return questions.promo_sunset_candidates(inputs.features(spark, data_dir))


def promo_rollout_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion withdrawal phases and the revenue at risk in each."""
    return questions.promo_rollout_phases(inputs.features(spark, data_dir))


def ideal_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top decile of customers with the rest."""
    return questions.ideal_customer_profile(inputs.features(spark, data_dir))


def segment_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each segment and rank its priority for retention spending."""
    return questions.segment_priorities(inputs.features(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business-wide KPIs."""
    return questions.kpi_summary(inputs.features(spark, data_dir))


def value_driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each behavioural feature with spend."""
    return correlations.spend_correlations(inputs.behaviour(spark, data_dir))
