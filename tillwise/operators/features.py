"""Build the customer feature table: totals, flags, scores and segment, one row per purchasing customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillwise import schemas
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.cuts import Cuts, Percentile, percentile_cuts, with_cuts
from tillwise.operators.scoring import SCORE_CUTS, assign_segments, rfm_scores
from tillwise.operators.totals import (
    customer_activity,
    customer_measures,
    with_item_counts,
)
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sources.scratch import materialize

# An observed value is >= an interpolated percentile exactly when it is >= the first observed value
# at or above that percentile. The flags therefore compare against observed values, avoiding rounding.
_MEDIAN_FREQUENCY = Cuts(
    "_median_frequency", ("frequency", "customer_id"), (Percentile(50, above=True),)
)


def _tier_cuts(policy: Policy) -> Cuts:
    lower_bounds = tuple(
        Percentile(percent, above=True) for percent in policy.tier_percentiles
    )
    return Cuts("_tier_cuts", ("monetary", "customer_id"), lower_bounds)


def _return_rate_cuts(policy: Policy) -> tuple[Cuts, Column]:
    return percentile_cuts(
        "_return_rate_cuts",
        ("return_rate", "customer_id"),
        policy.satisfaction_percentile,
    )


def satisfaction_flag(
    customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``satisfaction_flag``: 1 for repeat buyers with a return rate strictly below ``return_rate_limit``."""
    cuts, limit = _return_rate_cuts(policy)
    flag = expr(
        f"int(return_rate < {cuts.value(1)} AND frequency >= {policy.satisfaction_min_orders})"
    )
    flagged = with_cuts(customers, [cuts]).withColumns(
        {"return_rate_limit": limit, "satisfaction_flag": flag}
    )
    return flagged.drop(cuts.name)


def value_tier(customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``value_tier``: High, Mid or Low by spend. Customers with equal spend get the same tier."""
    cuts = _tier_cuts(policy)
    mid_min, high_min = cuts.value(0), cuts.value(1)
    tier_expr = f"CASE WHEN monetary >= {high_min} THEN 'High' WHEN monetary >= {mid_min} THEN 'Mid' ELSE 'Low' END"
    return (
        with_cuts(customers, [cuts])
        .withColumn("value_tier", expr(tier_expr))
        .drop(cuts.name)
    )


def loyal_by_revenue(
    customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``loyal_defa``: 1 for High-tier customers with low promotion dependency."""
    is_loyal = (
        f"value_tier = 'High' AND dependency_score < {policy.loyal_max_dependency}"
    )
    return customers.withColumn("loyal_defa", expr(f"if({is_loyal}, 1, 0)"))


def loyal_by_behaviour(
    customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``loyal_defb``: 1 for recent buyers with at least the median number of orders."""
    is_loyal = f"frequency >= {_MEDIAN_FREQUENCY.value(0)} AND recency <= {policy.loyal_max_recency}"
    flagged = with_cuts(customers, [_MEDIAN_FREQUENCY]).withColumn(
        "loyal_defb", expr(f"if({is_loyal}, 1, 0)")
    )
    return flagged.drop(_MEDIAN_FREQUENCY.name)


def score_activity(activity: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute all measures, flags, scores and segments for the buyers in a materialized ``customer_activity`` table."""
    all_cuts = [
        *SCORE_CUTS,
        _MEDIAN_FREQUENCY,
        _tier_cuts(policy),
        _return_rate_cuts(policy)[0],
    ]
    return (
        with_cuts(customer_measures(activity), all_cuts)
        .transform(satisfaction_flag, policy)
        .transform(value_tier, policy)
        .transform(loyal_by_revenue, policy)
        .transform(loyal_by_behaviour, policy)
        .transform(rfm_scores)
        .transform(assign_segments, policy.segment_rules)
    )


def build_scored_customers(
    lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build customer features from raw invoice lines, retaining the underlying totals and ``snapshot``."""
    cleaned_lines = clean_lines(lines, policy)
    activity = materialize(customer_activity(cleaned_lines, policy), "activity")
    return with_item_counts(score_activity(activity, policy), cleaned_lines)


def customer_features(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Transform raw invoice lines into the 21-column feature table, one row per customer with a sale."""
    return build_scored_customers(lines, policy).selectExpr(*schemas.FEATURES_SCHEMA)
