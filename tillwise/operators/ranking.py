"""Skew-resistant row numbers and running aggregates.

A standard window sorts each group in one task, which does not scale to a global window or to a
skewed key, such as an account with a third of all orders. This module range-partitions the rows
into *slices* using randomly sampled keys as *range bounds*. Slices are sorted independently, and a
small table of per-slice aggregates supplies the offset from preceding slices. Sampling only affects
load balancing: every row is processed, and the result is the same for any bounds.

An ``order`` is a sequence of column names or SQL expressions. It sorts ascending with nulls first,
so ``"-monetary"`` sorts by spend descending, and it should end in a tie-breaker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, inline, lit, when

from tillwise.functions.literals import encode_literal, typed_literal
from tillwise.operators.joins import join_null_safe

ROWS_PER_SLICE = 50_000
MIN_RANGE_BOUNDS = 12
MAX_RANGE_BOUNDS = 65_535


def sort_key(order: Sequence[str]) -> str:
    """Build SQL for a struct sort key equivalent to ``order``, with fields ``k0``, ``k1`` and so on."""
    return (
        "struct(" + ", ".join(f"{expr} AS k{i}" for i, expr in enumerate(order)) + ")"
    )


def _assign_range_slices(
    rows: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Add ``_slice``, the number of range bounds below the row's key. Also return the bounds as an array column."""
    key = F.expr(sort_key(order))
    keys_df = rows.select(key.alias("key"))
    row_count = keys_df.count()
    target_sample_size = min(
        max(row_count / ROWS_PER_SLICE, MIN_RANGE_BOUNDS), MAX_RANGE_BOUNDS / 2
    )
    sample_df = (
        keys_df.sample(target_sample_size / (row_count + target_sample_size), seed=0)
        .orderBy("key")
        .limit(MAX_RANGE_BOUNDS)
    )
    range_bounds = [
        row[0] for row in sample_df.select(encode_literal(col("key"))).collect()
    ]
    array_type = f"array<{keys_df.schema['key'].dataType.simpleString()}>"

    def to_array_literal(encoded_keys: Sequence[str]) -> Column:
        return typed_literal(f"[{','.join(encoded_keys)}]", array_type)

    # Unroll the binary search into one projection per step, since a higher-order function would not use codegen.
    sliced_df = rows.withColumn("_slice", lit(0))
    current_slice = F.expr("_slice")
    lower_half = F.expr("2 * _slice")
    upper_half = F.expr("2 * _slice + 1")
    for bit in reversed(range(len(range_bounds).bit_length())):
        midpoint = get(
            to_array_literal(range_bounds[2**bit - 1 :: 2 ** (bit + 1)]), current_slice
        )
        sliced_df = sliced_df.withColumn(
            "_slice", when(midpoint < key, upper_half).otherwise(lower_half)
        )
    return sliced_df, to_array_literal(range_bounds)


def _running_window_sql(
    partition_cols: Sequence[str], order: Sequence[str], frame_end: str
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    return f"OVER ({partition_by} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def _filter_spanning_groups(
    sliced_df: DataFrame, range_bounds: Column, by: Sequence[str]
) -> DataFrame:
    """Filter to groups that contain a range bound. Only these can span multiple slices."""
    if not by:
        return sliced_df
    bounds_df = sliced_df.sparkSession.range(1, numPartitions=1).select(
        inline(range_bounds)
    )
    join_condition = " AND ".join(f"{column} <=> k{i}" for i, column in enumerate(by))
    return sliced_df.join(broadcast(bounds_df), F.expr(join_condition), "left_semi")


def with_running_aggregates(
    rows: DataFrame,
    order: Sequence[str],
    sums: Mapping[str, str],
    by: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
    highest_before: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates, ordered by ``order`` within each ``by`` group.

    ``rows`` is scanned several times, so pass a materialized DataFrame. Each mapping is from an
    output column name to a SQL expression.

    Args:
        sums: Non-null expressions to sum up to and including the current row. Use ``"1"`` for row numbers.
        totals: Non-null expressions to sum over the whole group.
        highest_before: Expressions to take the maximum of over preceding rows, e.g. to get the previous timestamp.
    """
    totals, maxima = totals or {}, highest_before or {}
    slice_keys = [*by, "_slice"]
    sliced_df, range_bounds = _assign_range_slices(rows, [*by, *order])

    slice_agg_exprs = [
        *[f"sum({expr}) AS {name}" for name, expr in {**sums, **totals}.items()],
        *[f"max({expr}) AS {name}" for name, expr in maxima.items()],
    ]
    slice_aggs_df = (
        _filter_spanning_groups(sliced_df, range_bounds, by)
        .groupBy(*slice_keys)
        .agg(*map(F.expr, slice_agg_exprs))
    )
    preceding_slices_window = _running_window_sql(by, ["_slice"], "1 PRECEDING")
    all_slices_window = _running_window_sql(by, ["_slice"], "UNBOUNDED FOLLOWING")
    offsets_df = slice_aggs_df.selectExpr(
        *slice_keys,
        *[f"sum({name}) {preceding_slices_window} AS _{name}" for name in sums],
        *[f"sum({name}) {all_slices_window} AS _{name}" for name in totals],
        *[f"max({name}) {preceding_slices_window} AS _{name}" for name in maxima],
    )

    running_window = _running_window_sql(slice_keys, order, "CURRENT ROW")
    all_rows_window = _running_window_sql(slice_keys, order, "UNBOUNDED FOLLOWING")
    preceding_rows_window = _running_window_sql(slice_keys, order, "1 PRECEDING")
    # Safe to broadcast: there are at most two offset rows per range bound.
    return join_null_safe(
        sliced_df, broadcast(offsets_df), slice_keys, "left"
    ).selectExpr(
        *rows.columns,
        *[
            f"sum({expr}) {running_window} + coalesce(_{name}, 0) AS {name}"
            for name, expr in sums.items()
        ],
        *[
            f"coalesce(_{name}, sum({expr}) {all_rows_window}) AS {name}"
            for name, expr in totals.items()
        ],
        *[
            f"greatest(max({expr}) {preceding_rows_window}, _{name}) AS {name}"
            for name, expr in maxima.items()
        ],
    )
