"""Model scoring queries. Evaluation reports are logged and saved as JSON in the output directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.layout import OutputFolder
from tillwise.models import (
    clusters,
    early_value,
    forecasts,
    lifetime_value,
    recommendations,
    repeat_buying,
    uplift,
)
from tillwise.models.regression import ModelRun
from tillwise.plans import inputs, retention
from tillwise.sources import files
from tillwise.sources.tables import read_table

log = logging.getLogger(__name__)


def _report_model_run(
    model_name: str, run: ModelRun, output_dir: str | None
) -> DataFrame:
    spark = run.scores.sparkSession
    log.info("Quality of %s: %s", model_name, run.report)
    files.write_json(
        spark, OutputFolder.at(spark, output_dir).report(model_name), run.report
    )
    return run.scores


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into eight clusters by recency, frequency and spend."""
    return clusters.rfm_clusters(inputs.segments(spark, data_dir))


def repeat_buying_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a BG/NBD model to estimate the probability that each customer is still active."""
    return repeat_buying.repeat_buying(inputs.sales(spark, data_dir))


def churn_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each customer's probability of no purchase in the next 90 days, backtested on the last 90 days."""
    return _report_model_run(
        "churn_risk_model",
        forecasts.predict_churn_risk(inputs.sales(spark, data_dir)),
        output_dir,
    )


def future_revenue_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each customer's spend in the next 90 days, backtested on the last 90 days."""
    return _report_model_run(
        "future_revenue_model",
        forecasts.predict_future_revenue(inputs.sales(spark, data_dir)),
        output_dir,
    )


def high_value_early_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each customer's probability of reaching the High tier, based on their first 30 days."""
    run = early_value.predict_early_high_value(
        inputs.load_cleaned_lines(spark, data_dir)
    )
    return _report_model_run("high_value_early_model", run, output_dir)


def product_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate five personalized product recommendations per customer, backtested on the last 90 days."""
    run = recommendations.recommend_products(
        inputs.sales(spark, data_dir), read_table(spark, data_dir, "products")
    )
    return _report_model_run("product_recommendations", run, output_dir)


def campaign_uplift_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate a message's uplift in each customer's purchase probability, and whether offers can be stopped."""
    run = uplift.campaign_uplift(
        read_table(spark, data_dir, "campaign_events"), inputs.sales(spark, data_dir)
    )
    return _report_model_run("campaign_uplift_model", run, output_dir)


def campaign_stop_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the uplift of each campaign assigned to a customer and flag the campaigns to stop."""
    assignments = retention.campaign_assignments(spark, data_dir)
    events = read_table(spark, data_dir, "campaign_events")
    sales = inputs.sales(spark, data_dir)
    return _report_model_run(
        "campaign_stop_list",
        uplift.campaign_stop_list(assignments, events, sales),
        output_dir,
    )


def customer_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability and typical spend for the 90 days after the snapshot."""
    return forecasts.customer_outlook(inputs.sales(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's expected purchase days and revenue next year. These can be summed for budgeting."""
    return lifetime_value.lifetime_value(inputs.sales(spark, data_dir))
