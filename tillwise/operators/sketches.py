"""Approximate versions of the most expensive queries, using mergeable sketches with known error bounds."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from tillwise.functions.literals import typed_literal
from tillwise.operators.cuts import Cuts
from tillwise.operators.scoring import SCORE_CUTS, rfm_scores
from tillwise.operators.selection import Number, to_sql_literal
from tillwise.policy import DEFAULT_POLICY, Policy

# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000
# Number of customer ID quantiles used to break ties between equal values.
TIE_QUANTILES = 1000
# HyperLogLog distinct counts use 2 ** 14 registers, which gives a standard error of 0.8%.
HLL_LOG_REGISTERS = 14


def approx_feature_cutpoints(
    customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Approximate all percentile thresholds for scores, tiers and flags in a single pass."""
    quintiles = {20, 40, 60, 80}
    percentiles_by_feature = {
        "recency": sorted(quintiles),
        "frequency": sorted(quintiles | {50}),
        "monetary": sorted(quintiles | set(policy.tier_percentiles)),
        "return_rate": [policy.satisfaction_percentile],
    }
    sketches = [
        struct(
            lit(feature).alias("feature"),
            count(feature).alias("n"),
            lit(percentiles).alias("pcts"),
            percentile_approx(
                col(feature).cast("double"),
                [pct / 100 for pct in percentiles],
                SKETCH_ACCURACY,
            ).alias("cuts"),
        )
        for feature, percentiles in percentiles_by_feature.items()
    ]
    return (
        customers.agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .selectExpr("*", "posexplode(pcts) AS (place, pct)")
        .selectExpr("feature", "pct", "n", "cuts[place] AS cut_value")
    )


def _tie_sketch(column: str, value: Number, min_id: int) -> Column:
    """Build a struct of the customer counts below and equal to ``value``, and ID quantiles of the ties.

    IDs are sketched as offsets from ``min_id`` because large IDs lose precision when cast to double.
    """
    quantiles = typed_literal(
        json.dumps([i / TIE_QUANTILES for i in range(TIE_QUANTILES + 1)]),
        "array<double>",
    )
    is_below = f"{column} < {to_sql_literal(value)}"
    is_tied = f"{column} = {to_sql_literal(value)}"
    offsets = percentile_approx(
        expr(f"if({is_tied}, double(customer_id - {min_id}BD), NULL)"),
        quantiles,
        SKETCH_ACCURACY,
    )
    return struct(expr(f"count_if({is_below})"), expr(f"count_if({is_tied})"), offsets)


def _get_offset_at_rank(
    rank: int, below_count: int, tie_count: int, offsets: Sequence[float] | None
) -> int:
    """Look up the approximate customer ID offset for ``rank`` in a ``_tie_sketch`` result."""
    if not offsets:
        return 0
    return int(
        offsets[
            min(
                max(round(TIE_QUANTILES * (rank - below_count) / tie_count), 0),
                TIE_QUANTILES,
            )
        ]
    )


def _compute_approx_cuts(
    customers: DataFrame, cut_specs: Sequence[Cuts]
) -> dict[str, Column]:
    """Approximate cut points in two passes: one for their values, one to break ties by customer ID.

    Returns an empty dict if there are no customer IDs or their range exceeds double precision.
    """
    agg_exprs = [
        F.min("customer_id").alias("lowest_id"),
        F.max("customer_id").alias("highest_id"),
    ]
    for spec in cut_specs:
        quantiles = [point.percent / 100 for point in spec.points]
        sketch = struct(
            count(spec.order[0]),
            percentile_approx(spec.order[0], quantiles, SKETCH_ACCURACY),
        )
        agg_exprs.append(sketch.alias(spec.name))
    stats = customers.agg(*agg_exprs).collect()[0]
    if stats.lowest_id is None or stats.highest_id - stats.lowest_id > 2**53:
        return {}

    tie_keys = list(
        {
            (spec.order[0], value)
            for spec in cut_specs
            for value in stats[spec.name][1] or []
        }
    )
    tie_sketches = [
        _tie_sketch(column, value, stats.lowest_id) for column, value in tie_keys
    ]
    tie_stats = dict(
        zip(tie_keys, customers.agg(*tie_sketches).collect()[0], strict=True)
    )

    columns = {}
    for spec in cut_specs:
        n, values = stats[spec.name]
        cut_keys = [
            (
                value,
                stats.lowest_id
                + _get_offset_at_rank(point.rank(n), *tie_stats[spec.order[0], value]),
            )
            for point, value in zip(spec.points, values or [], strict=False)
        ]
        columns[spec.name] = spec.literal(n, cut_keys)
    return columns


def approx_rfm_scores(customers: DataFrame) -> DataFrame:
    """Compute ``rfm_scores`` from approximate cut points, in two passes and without shuffling customer rows.

    Only customers ranked within about 0.1% of a quintile boundary can differ from their exact score.
    Falls back to exact scoring when the sketches cannot guarantee that bound.
    """
    return rfm_scores(
        customers.withColumns(_compute_approx_cuts(customers, SCORE_CUTS))
    )


def approx_active_customers(
    sales: DataFrame, windows: Sequence[int] = (30, 90)
) -> DataFrame:
    """Estimate distinct buyers over trailing windows of days, for each day with sales.

    Sales are scanned once to build daily HyperLogLog sketches. These are merged into multi-day blocks
    and then into windows, which takes far fewer merges than building windows directly from days.
    """
    block_days = math.gcd(*windows, 10)
    block_sketches = (
        sales.filter("invoice_date IS NOT NULL")
        .groupBy(expr("date(invoice_date) AS day"))
        .agg(
            expr("count(*) AS sale_rows"),
            hll_sketch_agg("customer_id", HLL_LOG_REGISTERS).alias("buyers"),
        )
        .selectExpr("*", f"explode(sequence(0, {block_days - 1})) AS age")
        .groupBy(expr("day + age AS last_day"))
        .agg(
            expr("max(if(age = 0, sale_rows, NULL)) AS sale_rows"),
            expr("hll_union_agg(buyers) AS buyers"),
        )
    )
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(buyers) FILTER (WHERE age < {days})) AS active_{days}"
        )
        for days in windows
    ]
    return (
        block_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(windows) - 1}, {block_days})) AS age"
        )
        .groupBy(expr("last_day + age AS trade_day"))
        .agg(expr("max(if(age = 0, sale_rows, NULL)) AS sale_rows"), *estimates)
        .filter("sale_rows IS NOT NULL")
    )
