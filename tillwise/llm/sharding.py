"""Shard documents along a Hilbert curve over several metadata columns.

Documents that are close on the curve are close in every column. Each shard, and each file within it,
therefore has a small bounding box, so a filter on any of the columns can skip most of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, element_at, expr, struct

from tillwise.functions.literals import collect_as_literals
from tillwise.llm import corpus
from tillwise.operators.ranking import with_running_aggregates
from tillwise.sources.scratch import (
    drop_materialized,
    materialize,
    replace_materialized,
)
from tillwise.sources.tables import create_table_writer

MAX_BITS_PER_DIMENSION = 10

# SQL expression for a document's weight under each balancing strategy.
_BALANCE_WEIGHTS = {"rows": "1L", "bytes": "size"}


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each point, given coordinates with ``bits`` bits per axis.

    Uses the transform from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = [coordinate.astype(np.int64) for coordinate in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are the Gray code of the index.
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _quantile_bucket(df: DataFrame, column: str, bits: int) -> Column:
    """Map a column of any orderable type to ``2**bits`` buckets with roughly equal row counts."""
    counts = materialize(df.groupBy(col(column).alias("value")).count(), "value-counts")
    cumulative = with_running_aggregates(
        counts, ["value"], {"so_far": "count"}, totals={"total": "count"}
    )
    midpoint_bucket = expr(f"(2 * so_far - count) * {2**bits} DIV (2 * total) AS cell")
    bucket_starts = cumulative.groupBy(midpoint_bucket).agg(
        expr("min(struct(value)) AS start")
    )
    boundaries = collect_as_literals(
        bucket_starts.selectExpr(
            "sort_array(collect_list(struct(cell, start))) AS scale"
        )
    )["scale"]
    drop_materialized(counts)
    value = struct(col(column).alias("value"))
    return element_at(
        F.filter(boundaries, lambda boundary: boundary["start"] <= value), -1
    )["cell"]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    shards: int,
    law: str = "rows",
    bits: int = 8,
) -> DataFrame:
    """Return each document's ``size``, ``curve_index``, ``shard`` and zero-based ``slot`` within the shard.

    The curve is split into contiguous ranges, with ``law`` as the balancing strategy. With ``rows``, row
    counts differ by at most one. With ``bytes``, shard sizes are within one document of equal, where a
    document's size is its text's UTF-8 byte length plus one. Ties on the curve are broken by id, so shards
    stay balanced however skewed the values are.

    Nulls sort first, and null text counts as zero bytes. Rows with a null id are dropped, and the rest
    are deduplicated by id.
    """
    if law not in _BALANCE_WEIGHTS or shards < 1:
        raise ValueError(
            f"Give a positive number of shards and a law among {list(_BALANCE_WEIGHTS)}"
        )
    if not 0 < bits <= MAX_BITS_PER_DIMENSION or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            f"The curve takes 1 to {MAX_BITS_PER_DIMENSION} bits per dimension, and 63 in all"
        )

    @arrow_udf("long")
    def curve_index(*coordinates: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index([coordinate.to_numpy() for coordinate in coordinates], bits)
        )

    axis_columns = [f"axis{i}" for i in range(len(dimensions))]
    size = expr("coalesce(octet_length(text), 0) + 1L")
    metadata = corpus.documents(docs).select("doc_id", size, *dimensions)
    metadata = materialize(metadata.toDF("doc_id", "size", *axis_columns), "axes")
    index = curve_index(
        *[_quantile_bucket(metadata, axis, bits) for axis in axis_columns]
    )
    points = replace_materialized(
        metadata, metadata.select("doc_id", "size", index.alias("curve_index")), "curve"
    )

    weight = _BALANCE_WEIGHTS[law]
    sort_keys = ["curve_index", "doc_id"]
    cumulative = with_running_aggregates(
        points, sort_keys, {"place": "1", "so_far": weight}, totals={"total": weight}
    )
    shard_expr = (
        f"int(CAST(so_far - {weight} AS decimal(25)) * {shards} DIV total) AS shard"
    )
    assignments = replace_materialized(
        points,
        cumulative.selectExpr(*points.columns, shard_expr, "place"),
        "placements",
    )
    shard_starts = assignments.groupBy("shard").agg(expr("min(place) AS first"))
    return assignments.join(broadcast(shard_starts), "shard").selectExpr(
        *points.columns, "shard", "place - first AS slot"
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with each file holding a sorted, contiguous range of the curve.

    Readers can then skip files using Parquet statistics. Existing ``shard`` or ``slot`` columns are replaced.
    """
    sharded_docs = (
        corpus.documents(docs)
        .drop("shard", "slot")
        .join(assignments.select("doc_id", "shard", "slot"), "doc_id")
    )
    create_table_writer(sharded_docs.orderBy("shard", "slot"), path).parquet(
        path, partitionBy="shard"
    )
