"""Retention planning: join a playbook of per-segment recommendations to segment profiles and customers.

Segment names must match exactly. The playbook and plan steps are manually maintained reference tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillwise.operators.joins import lookup_join


def segment_value_map(
    profile: DataFrame, playbook: DataFrame, organic_threshold: float = 0.5
) -> DataFrame:
    """Return spend and promotion dependency per playbook segment, classified as Organic or Promo-Driven."""
    label = when(col("avg_dependency") < organic_threshold, "Organic").otherwise(
        "Promo-Driven"
    )
    return profile.join(playbook, "segment", "left_semi").select(
        "segment", "customers", "avg_dependency", "avg_monetary", label.alias("side")
    )


def promo_revenue_exposure(profile: DataFrame) -> DataFrame:
    """Estimate each segment's promotion-dependent revenue from the profile's rounded values."""
    return profile.selectExpr(
        "segment",
        "total_revenue",
        "avg_dependency",
        "total_revenue * avg_dependency AS exposure",
    ).orderBy("exposure", "segment")


def retention_playbook(profile: DataFrame, playbook: DataFrame) -> DataFrame:
    """Enrich each playbook row with its segment's size, spend and dependency, defaulting to 0 for empty segments."""
    return (
        playbook.join(profile, "segment", "left")
        .selectExpr(
            "segment",
            "playbook_order",
            "priority",
            "coalesce(customers, 0) AS customers",
            "coalesce(avg_monetary, 0) AS avg_revenue",
            "coalesce(avg_dependency, 0) AS avg_dependency",
            "expected_lift",
            "kpi",
            "coalesce(array_compact(campaigns.title), array()) AS campaign_titles",
            "promo_action",
            "campaigns",
        )
        .orderBy("playbook_order", "segment")
    )


def campaign_assignments(features: DataFrame, playbook: DataFrame) -> DataFrame:
    """Return one row per customer and campaign for their segment, numbered in playbook order."""
    campaigns = playbook.selectExpr(
        "segment", "posexplode(campaigns) AS (place, campaign)"
    )
    return lookup_join(
        features.select("customer_id", "segment"), campaigns, "segment"
    ).selectExpr(
        "customer_id",
        "place + 1 AS campaign_no",
        "segment",
        "campaign.title",
        "campaign.description",
    )


def priority_assignments(
    features: DataFrame, playbook: DataFrame, default_urgency: str = "medium"
) -> DataFrame:
    """Tag every customer with their segment's retention rank, priority, action group and urgency."""
    priorities = playbook.select(
        "segment", "retention_priority", "priority", "action_group", "urgency"
    )
    return (
        lookup_join(
            features.select("customer_id", "segment"), priorities, "segment", how="left"
        )
        .select("customer_id", *priorities.columns)
        .withColumn(
            "urgency", coalesce(expr("nullif(urgency, '')"), lit(default_urgency))
        )
    )


def action_schedule(features: DataFrame, plan_steps: DataFrame) -> DataFrame:
    """Return one row per customer and plan step that targets their segment."""
    steps = plan_steps.selectExpr(
        "plan_name",
        "step_no",
        "explode(array_distinct(segments)) AS segment",
        "timing",
        "action_text",
    )
    scheduled = lookup_join(features.select("customer_id", "segment"), steps, "segment")
    return scheduled.select("customer_id", *steps.columns)


def executive_kpis(features: DataFrame, profile: DataFrame) -> DataFrame:
    """Compute the headline KPIs for the executive brief. Both averages are unweighted means across segments."""
    return profile.agg(
        lit(features.count()).cast("bigint").alias("total_customers"),
        expr(
            "double(coalesce(sum(CAST(total_revenue AS DECIMAL(38, 2))), 0)) AS total_revenue"
        ),
        expr("avg(avg_dependency) AS avg_dependency"),
        expr("100 * avg(pct_satisfied) AS pct_satisfied"),
    )
