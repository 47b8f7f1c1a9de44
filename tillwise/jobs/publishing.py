"""Jobs that publish tables derived from the feature table: segment profile, dashboard data and business answers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.jobs.layout import OutputFolder
from tillwise.operators import concentration, distributions, profiles, questions
from tillwise.sources.saved import (
    load_features,
    read_features,
    read_profile,
    write_profile,
)
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import read_parquet, save_table
from tillwise.sources.views import register_views

# Most of these tables are small, so compute several concurrently to improve cluster utilisation.
MAX_PARALLEL_WRITES = 6

DatasetBuilder = Callable[[DataFrame], DataFrame]

DASHBOARD_DATASETS: Mapping[str, DatasetBuilder] = {
    "overview_kpis": profiles.overview_kpis,
    "segment_overview": profiles.segment_overview,
    "revenue_box_stats": distributions.revenue_box_stats,
    "pareto_curve": concentration.pareto_curve,
    "pareto_threshold": concentration.pareto_threshold,
    "customer_chart_points": distributions.customer_chart_points,
    "dependency_histogram": distributions.dependency_histogram,
    "frequency_histogram": distributions.frequency_histogram,
    "rf_density": profiles.rf_density,
}


def _save_datasets(
    datasets: Mapping[str, DatasetBuilder], features: DataFrame, folder: str
) -> dict[str, DataFrame]:
    @inheritable_thread_target(features.sparkSession)
    def save_dataset(name: str) -> DataFrame:
        return save_table(datasets[name](features), f"{folder}/{name}")

    with ThreadPoolExecutor(MAX_PARALLEL_WRITES) as pool:
        return dict(zip(datasets, pool.map(save_dataset, datasets), strict=True))


def save_profile(spark: SparkSession, outputs: OutputFolder) -> DataFrame:
    """Read the ``features`` CSV, overwrite the ``profile`` CSV and return the profile as saved."""
    write_profile(
        profiles.segment_profile(read_features(spark, outputs.table("features"))),
        outputs.table("profile"),
    )
    return read_profile(spark, outputs.table("profile"))


def publish_dashboards(spark: SparkSession, outputs: OutputFolder) -> DataFrame:
    """Read the ``customer_features`` table and overwrite one table per dataset under ``dashboards``.

    Returns the row count of each dataset.
    """
    features = read_parquet(
        spark, outputs.table("customer_features"), schemas.FEATURES_SCHEMA
    )
    saved_tables = _save_datasets(
        DASHBOARD_DATASETS, features, outputs.table("dashboards")
    )
    count_dfs = [
        table.selectExpr(f"'{name}' AS dataset", "count(*) AS row_count")
        for name, table in saved_tables.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def query_saved_features(
    spark: SparkSession, features_path: str, statement: str, output_path: str
) -> DataFrame:
    """Run SQL on ``rfm_features`` and ``v_rfm`` using only a saved feature table, and save the full result."""
    register_views(load_features(spark, features_path))
    return save_table(spark.sql(statement), output_path)


def _customer_count_expr(answer_df: DataFrame) -> str:
    """Return a SQL expression for the number of customers that each result row represents."""
    return next(
        (
            column
            for column in ("customers", "n", "total_customers")
            if column in answer_df.columns
        ),
        "1",
    )


def save_business_answers(
    features: DataFrame, lines: DataFrame, outputs: OutputFolder
) -> DataFrame:
    """Register the SQL views and overwrite one table per business question under ``answers``.

    Returns the row count and number of customers covered for each answer.
    """
    register_views(features, lines)
    spark = features.sparkSession
    countries = materialize(
        spark.sql("SELECT DISTINCT customer_id, country FROM invoice_lines"),
        "countries",
    )
    datasets = {
        "loyalty_classes": questions.loyalty_classes,
        "loyal_revenue_quintiles": questions.loyal_revenue_quintiles,
        "ideal_customer_profile": questions.ideal_customer_profile,
        "country_demand": partial(questions.country_demand, lines=countries),
        "country_opportunity": partial(questions.country_opportunity, lines=countries),
        "value_tier_profile": questions.value_tier_profile,
        "high_value_warnings": questions.high_value_warnings,
        "promo_sunset_candidates": questions.promo_sunset_candidates,
        "promo_rollout_phases": questions.promo_rollout_phases,
        "segment_priorities": questions.segment_priorities,
        "kpi_summary": questions.kpi_summary,
    }
    count_dfs = [
        answer_df.selectExpr(
            f"'{name}' AS question",
            "count(*) AS row_count",
            f"coalesce(sum({_customer_count_expr(answer_df)}), 0) AS customers_covered",
        )
        for name, answer_df in _save_datasets(
            datasets, spark.table("v_rfm"), outputs.table("answers")
        ).items()
    ]
    return reduce(DataFrame.union, count_dfs)
