"""Customer audience lists for marketing campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillwise.functions.exact import round_to_double
from tillwise.functions.labels import first_match
from tillwise.functions.literals import collect_as_literals
from tillwise.operators.questions import BEST_TENTH, with_customer_group
from tillwise.operators.ranking import with_running_aggregates


def _get_segment_by_spend(features: DataFrame, segment: str) -> DataFrame:
    return features.filter(col("segment") == segment).orderBy(
        desc("monetary"), "customer_id"
    )


def champions_list(features: DataFrame) -> DataFrame:
    """Return the Champions segment with its behavioural metrics, sorted by descending spend."""
    return _get_segment_by_spend(features, "Champions").select(
        "customer_id",
        "recency",
        "frequency",
        round_to_double("monetary", 2).alias("lifetime_revenue"),
        round_to_double("dependency_score", 3).alias("promo_dependency"),
        "satisfaction_flag",
        "tenure_days",
    )


def winback_list(
    features: DataFrame, concierge_above: int = 1000, email_above: int = 500
) -> DataFrame:
    """Return the At Risk customers with a win-back action tiered by spend."""
    action = first_match(
        {
            "Tier-1: Concierge": col("monetary") > concierge_above,
            "Tier-2: Email Seq": col("monetary") > email_above,
        },
        otherwise="Tier-3: Monitor",
    )
    return _get_segment_by_spend(features, "At Risk").select(
        "customer_id",
        "recency",
        round_to_double("monetary", 0).alias("revenue"),
        round_to_double("dependency_score", 3).alias("dependency"),
        action.alias("action"),
    )


def lost_sunset_list(
    features: DataFrame, max_dependency: float = 0.7, offer_above: int = 300
) -> DataFrame:
    """Return the Lost customers with a recommendation: phase out promotions, send a final offer or suppress."""
    recommendation = first_match(
        {
            "Phase Out Now": col("dependency_score") > max_dependency,
            "Last-Chance Offer": col("monetary") > offer_above,
        },
        otherwise="Suppress",
    )
    return _get_segment_by_spend(features, "Lost").select(
        "customer_id",
        "recency",
        round_to_double("monetary", 0).alias("revenue"),
        recommendation.alias("recommendation"),
    )


def lookalike_audience(features: DataFrame) -> DataFrame:
    """Return customers outside the top decile who match or beat its worst recency, frequency and spend."""
    grouped_df = with_customer_group(features)
    is_top_decile = col("customer_group") == BEST_TENTH
    thresholds = collect_as_literals(
        grouped_df.filter(is_top_decile).selectExpr(
            "max(recency) AS days", "min(frequency) AS orders", "min(monetary) AS spend"
        )
    )
    return grouped_df.filter(
        ~is_top_decile
        & (col("recency") <= thresholds["days"])
        & (col("frequency") >= thresholds["orders"])
        & (col("monetary") >= thresholds["spend"])
    ).select("customer_id", "segment", "recency", "frequency", "monetary", "rfm_total")


def promo_test_split(
    features: DataFrame, segment: str = "Need Attention", seed: int = 7
) -> DataFrame:
    """Randomly split a segment into ``no_promo`` and ``control`` arms, stratified by value tier.

    Customers are ordered by a seeded hash of their ID and assigned round-robin, so arm sizes within a
    tier differ by at most one and the assignment does not depend on row order.
    """
    segment_df = features.filter(col("segment") == segment).select(
        "customer_id", "value_tier"
    )
    numbered_df = with_running_aggregates(
        segment_df,
        [f"xxhash64({seed}, customer_id)", "customer_id"],
        {"turn": "1"},
        by=["value_tier"],
    )
    return numbered_df.selectExpr(
        "customer_id", "value_tier", "if(turn % 2 = 1, 'no_promo', 'control') AS arm"
    )
