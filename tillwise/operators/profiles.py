"""Summaries of the feature table, overall and by segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tillwise.functions.exact import (
    RoundingMode,
    mean,
    money_sum,
    percentage,
    ratio,
    round_to_double,
)
from tillwise.functions.labels import label_position
from tillwise.functions.literals import create_literal_df
from tillwise.policy import SCORE_RANGE, SEGMENTS


def segment_profile(
    features: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Aggregate size, spend and behaviour metrics for each non-empty segment, in segment order.

    Uses half-even rounding. The satisfaction and loyalty columns are fractions from 0 to 1, while
    ``revenue_share_pct`` is a percentage computed from the rounded totals.
    """
    half_even = RoundingMode.TO_EVEN
    metrics_df = features.groupBy("segment").agg(
        expr("count(*) AS customers"),
        mean("recency", 2, halves=half_even).alias("avg_recency"),
        mean("frequency", 2, halves=half_even).alias("avg_frequency"),
        mean("monetary", 2, halves=half_even).alias("avg_monetary"),
        expr("bround(sum(monetary), 2) AS total_revenue"),
        mean("dependency_score", 2, halves=half_even).alias("avg_dependency"),
        mean("satisfaction_flag", 2, halves=half_even).alias("pct_satisfied"),
        mean("loyal_defa", 2, halves=half_even).alias("loyal_defa_pct"),
        mean("loyal_defb", 2, halves=half_even).alias("loyal_defb_pct"),
    )
    revenue_share = ratio(
        "100 * total_revenue", "sum(total_revenue) OVER ()", 1, half_even
    )
    return (
        metrics_df.withColumn("revenue_share_pct", revenue_share)
        .withColumn("total_revenue", expr("double(total_revenue)"))
        .orderBy(label_position("segment", segments), "segment")
    )


def feature_summary(features: DataFrame) -> DataFrame:
    """Summarise the feature table in one row, including the agreement rate of the two loyalty flags."""
    half_even = RoundingMode.TO_EVEN
    return features.agg(
        expr("count(*) AS customers"),
        expr("count(DISTINCT segment) AS segments"),
        expr("count_if(value_tier = 'High') AS high_tier"),
        expr("count_if(value_tier = 'Mid') AS mid_tier"),
        expr("count_if(value_tier = 'Low') AS low_tier"),
        mean("dependency_score", 3, halves=half_even).alias("avg_dependency"),
        round_to_double("avg(return_rate)", 3, half_even).alias("avg_return_rate"),
        percentage("satisfaction_flag", 1, half_even).alias("pct_satisfied"),
        expr("count_if(loyal_defa = 1) AS loyal_a"),
        expr("count_if(loyal_defb = 1) AS loyal_b"),
        percentage("int(loyal_defa = loyal_defb)", 1, half_even).alias("agreement_pct"),
    )


def overview_kpis(features: DataFrame) -> DataFrame:
    """Compute the four headline KPIs for the overview dashboard."""
    return features.agg(
        expr("count(*) AS customers"),
        money_sum("monetary").alias("total_revenue"),
        expr("avg(avg_order_val) AS avg_order_value"),
        expr("count_if(segment = 'Champions') AS champions"),
    )


def tier_counts(features: DataFrame) -> DataFrame:
    """Count customers per value tier, sorted by count descending."""
    counts_df = features.groupBy("value_tier").agg(expr("count(*) AS customers"))
    return counts_df.orderBy(desc("customers"), "value_tier")


def segment_overview(
    features: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Return counts, revenue and mean scores for ``segments`` in the given order, including empty segments."""
    metrics_df = features.groupBy("segment").agg(
        expr("count(*) AS customers"),
        expr("sum(monetary) AS revenue"),
        *[expr(f"avg({dimension}_score) AS mean_{dimension}") for dimension in "rfm"],
    )
    segments_df = create_literal_df(
        features.sparkSession,
        enumerate(segments, 1),
        {"display_order": "int", "segment": "string"},
    )
    return (
        segments_df.join(metrics_df, "segment", "left")
        .selectExpr(
            "segment",
            "display_order",
            "coalesce(customers, 0) AS customers",
            "100 * coalesce(customers, 0) / sum(customers) OVER () AS customer_share_pct",
            "revenue",
            "double(revenue) / 1000 AS revenue_thousands",
            "mean_r",
            "mean_f",
            "mean_m",
        )
        .orderBy("display_order")
    )


def rf_density(scored: DataFrame) -> DataFrame:
    """Cross-tabulate customer counts by recency score (rows, 5 down to 1) and frequency score (columns)."""
    counts_df = scored.groupBy("r_score").agg(
        *[expr(f"count_if(f_score = {score}) AS f{score}") for score in SCORE_RANGE]
    )
    r_scores_df = create_literal_df(
        scored.sparkSession, [(score,) for score in SCORE_RANGE], {"r_score": "int"}
    )
    return (
        r_scores_df.join(broadcast(counts_df), "r_score", "left")
        .fillna(0)
        .orderBy(desc("r_score"))
    )
