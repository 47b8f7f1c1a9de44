"""Exact recency, frequency and monetary (RFM) quintile scores and rule-based segmentation."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, element_at, explode, expr, lit

from tillwise.functions.literals import typed_literal
from tillwise.operators.cuts import quintile_cuts, with_cuts
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.totals import recency, rfm_totals, with_snapshot
from tillwise.policy import SCORE_RANGE, STANDARD_RULES, SegmentRule
from tillwise.sources.scratch import materialize

SCORE_COLUMNS = ("r_score", "f_score", "m_score")

_RECENCY_CUTS = quintile_cuts("_recency_cuts", ("recency", "customer_id"))
_FREQUENCY_CUTS = quintile_cuts("_frequency_cuts", ("frequency", "customer_id"))
_MONETARY_CUTS = quintile_cuts("_monetary_cuts", ("monetary", "customer_id"))
SCORE_CUTS = (_RECENCY_CUTS, _FREQUENCY_CUTS, _MONETARY_CUTS)


def recency_score(customers: DataFrame) -> DataFrame:
    """Add ``r_score``: 5 for the most recent quintile. Ties get the same score, and nulls score 1."""
    return with_cuts(customers, [_RECENCY_CUTS]).withColumn(
        "r_score", coalesce(6 - _RECENCY_CUTS.value_band(), lit(1))
    )


def frequency_score(customers: DataFrame) -> DataFrame:
    """Add ``f_score``: 5 for the top quintile by order count. Ties are broken by customer ID."""
    return with_cuts(customers, [_FREQUENCY_CUTS]).withColumn(
        "f_score", _FREQUENCY_CUTS.band()
    )


def monetary_score(customers: DataFrame) -> DataFrame:
    """Add ``m_score``: 5 for the top quintile by spend. Ties are broken by customer ID."""
    return with_cuts(customers, [_MONETARY_CUTS]).withColumn(
        "m_score", _MONETARY_CUTS.band()
    )


def rfm_code(scored: DataFrame) -> DataFrame:
    """Add ``rfm_score``, the three scores as a digit string, and ``rfm_total``, their sum."""
    return scored.withColumns(
        {
            "rfm_score": expr("string(100 * r_score + 10 * f_score + m_score)"),
            "rfm_total": expr("r_score + f_score + m_score"),
        }
    )


def rfm_scores(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add all RFM scores, ranking customers within each ``by`` group, or globally by default."""
    return (
        with_cuts(customers, SCORE_CUTS, by)
        .transform(recency_score)
        .transform(frequency_score)
        .transform(monetary_score)
        .transform(rfm_code)
        .drop(*[cuts.name for cuts in SCORE_CUTS])
    )


def assign_segments(
    scored: DataFrame, rules: Sequence[SegmentRule] = STANDARD_RULES
) -> DataFrame:
    """Add the ``rule_no`` and ``segment`` of the first matching rule, or nulls if no rule matches.

    The matching rule is precomputed for all 125 score combinations, so each customer needs only a lookup.
    """
    rule_lookup = [
        next(
            (
                rule_no
                for rule_no, rule in enumerate(rules, start=1)
                if rule.matches(*scores)
            ),
            None,
        )
        for scores in product(SCORE_RANGE, repeat=3)
    ]
    lookup_index = expr("25 * (r_score - 1) + 5 * (f_score - 1) + m_score")
    segment_names = typed_literal(
        json.dumps([rule.segment for rule in rules]), "array<string>"
    )
    with_rule_no_df = scored.withColumn(
        "rule_no",
        element_at(typed_literal(json.dumps(rule_lookup), "array<int>"), lookup_index),
    )
    return with_rule_no_df.withColumn(
        "segment", element_at(segment_names, expr("rule_no"))
    )


def rfm_measures(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and spend as of ``snapshot``, from materialized totals."""
    return recency(with_snapshot(materialize(rfm_totals(sales), "rfm-totals")))


def segment_customers(
    sales: DataFrame, rules: Sequence[SegmentRule] = STANDARD_RULES
) -> DataFrame:
    """Return ``rfm_measures`` with scores and segment. Cheaper than building the full feature table."""
    return assign_segments(rfm_scores(rfm_measures(sales)), rules)


def rule_table_segments(segmented_df: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Segment every customer under each rule set in ``rule_table`` and flag segment changes."""
    score_grid_df = rule_table
    for score_col in SCORE_COLUMNS:
        score_grid_df = score_grid_df.withColumn(
            score_col, explode(lit(list(SCORE_RANGE)))
        )
    matches_rule = " AND ".join(
        f"{dimension}_score BETWEEN coalesce({dimension}_min, 1) AND coalesce({dimension}_max, 5)"
        for dimension in "rfm"
    )
    rule_lookup_df = score_grid_df.groupBy("rule_set", *SCORE_COLUMNS).agg(
        expr(f"min(struct(rule_no, segment)) FILTER (WHERE {matches_rule}) AS winner")
    )
    return segmented_df.join(
        broadcast_if_small(rule_lookup_df), list(SCORE_COLUMNS)
    ).selectExpr(
        "customer_id",
        "rule_set",
        "winner.rule_no",
        "winner.segment",
        "NOT winner.segment <=> segment AS changed",
    )
