"""Exact near-duplicate clustering, using a prefix-tree similarity join on word n-gram sets.

Candidates come from length and prefix filtering: two similar sets have similar sizes and share one of
their first few tokens in the global order. Each such token maps to a *bucket*, identified by the smallest
document id that contains it in that size class. A set is therefore shuffled to a few buckets rather than
once per token, and is still co-located with every possible match. ``prefix_tree`` joins the sets in a bucket.

Large buckets are split into *tiles*. The first pass self-joins each tile together with a copy of the
bucket's most representative set, the *pivot*, which links a large cluster of near duplicates in linear
time. The second pass joins only the sets outside the pivot's component with the other tiles, so no link
is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwise.llm import corpus
from tillwise.llm.arrays import get_string_buffers, concat_ranges, split_batches
from tillwise.llm.ordered_sets import build_ordered_sets
from tillwise.llm.prefix_tree import find_similarity_components
from tillwise.operators.components import connected_components
from tillwise.operators.joins import salted_join
from tillwise.sources.scratch import (
    drop_materialized,
    materialize,
    replace_materialized,
)

TOKENS_PER_TILE = 250_000
SETS_PER_TILE = 1_000

_SLICE_BYTES = 8 << 20


def _emit_prefix_tokens(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's prefix tokens, which are those that can be the first it shares with a similar set.

    ``left`` is the number of tokens remaining in the set, including the emitted one.
    """
    for batch in split_batches(batches, _SLICE_BYTES, "tokens"):
        data, offsets = get_string_buffers(batch["tokens"])
        offsets = offsets // 8
        sizes = batch["size"].to_numpy()
        prefix_lengths = np.diff(offsets) - -(-percent * sizes // 100) + 1
        positions = concat_ranges(offsets[:-1], prefix_lengths)
        rows = np.repeat(np.arange(batch.num_rows), prefix_lengths)
        yield pa.record_batch(
            {
                "token": data.view(np.int64)[positions],
                "doc_id": batch["doc_id"].take(rows),
                "size": sizes[rows],
                "left": offsets[rows + 1] - positions,
            }
        )


def _build_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Materialize each ``bucket`` with its members, number of ``tiles`` and most representative member (``pivot``)."""
    emit_prefixes = partial(_emit_prefix_tokens, percent=percent)
    prefix_tokens = materialize(
        sets.mapInArrow(emit_prefixes, "token long, doc_id long, size long, left long"),
        "prefixes",
    )
    # Size classes are powers of four. A set is assigned to every class from its smallest possible match's up to its own.
    size_classes = f"sequence(length(bin(size * {percent} DIV 100)) DIV 2, length(bin(size)) DIV 2)"
    prefixes = prefix_tokens.withColumn("size_class", expr(f"explode({size_classes})"))
    shared_tokens = (
        prefixes.groupBy("token", "size_class")
        .agg(
            *map(
                expr,
                [
                    "min(doc_id) AS bucket",
                    "min(size) AS smallest",
                    "max(left) AS most",
                    "count(*) AS sets",
                ],
            )
        )
        .filter("sets > 1")
    )
    members = (
        salted_join(prefixes, shared_tokens, "token", "size_class")
        .filter(f"{100 + percent} * least(left, most) >= {percent} * (size + smallest)")
        .groupBy("bucket", "doc_id", "size")
        .agg(expr("max(left) / size AS share"))
    )
    members = replace_materialized(prefix_tokens, members, "members")
    buckets = members.groupBy("bucket").agg(
        expr(
            f"greatest(sum(size) DIV {TOKENS_PER_TILE}, count(*) DIV {SETS_PER_TILE}) + 1 AS tiles"
        ),
        expr("max(struct(share, doc_id)).doc_id AS pivot"),
        expr("count(*) AS sets"),
    )
    buckets = buckets.filter("sets > 1").selectExpr(
        "bucket", "least(tiles, sets) AS tiles", "pivot"
    )
    return replace_materialized(
        members,
        salted_join(members.select("bucket", "doc_id"), buckets, "bucket"),
        "buckets",
    )


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by("doc_id")
    doc_ids = tile["doc_id"].to_numpy()
    sets = [np.frombuffer(tokens.as_buffer(), np.int64) for tokens in tile["tokens"]]
    roots = doc_ids[find_similarity_components(sets, tile["size"].to_numpy(), percent)]
    return pa.table({"node": doc_ids, "root": roots}).filter(doc_ids != roots)


def _join_tiles(assignments: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return edges that connect exactly the similar sets within each ``bucket`` and ``tile``."""
    tiles = salted_join(
        assignments.select("bucket", "tile", "doc_id"), sets, "doc_id"
    ).groupBy("bucket", "tile")
    return tiles.applyInArrow(
        lambda tile: _join_tile(tile, percent), "node long, root long"
    )


def _assign_first_pass_tiles(members: DataFrame) -> DataFrame:
    hashed_tile = "array(pmod(xxhash64(doc_id), tiles))"
    return members.withColumn(
        "tile",
        expr(f"explode(if(doc_id = pivot, sequence(0, tiles - 1), {hashed_tile}))"),
    )


def _assign_second_pass_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build a grid per multi-tile bucket that pairs each row of sets outside the pivot's component with each tile."""
    tiled = members.filter("tiles > 1")
    pivot_roots = (
        tiled.filter("doc_id = pivot")
        .join(components.toDF("pivot", "main"), "pivot", "left")
        .select("bucket", "main")
    )
    unmatched = (
        salted_join(tiled, pivot_roots, "bucket")
        .join(components.toDF("doc_id", "own"), "doc_id", "left")
        .filter("coalesce(own, doc_id) != coalesce(main, pivot)")
    )
    grids = (
        unmatched.groupBy("bucket")
        .agg(expr("count(*) AS outsiders"))
        .join(tiled.groupBy("bucket", "tiles").count(), "bucket")
        .selectExpr("bucket", "ceil(tiles * outsiders / count) AS height")
    )
    row_cells = "transform(sequence(0, tiles - 1), column -> pmod(hash(doc_id), height) * tiles + column)"
    column_cells = "transform(sequence(0, height - 1), row -> row * tiles + pmod(xxhash64(doc_id), tiles))"
    rows, columns = (
        salted_join(side, grids, "bucket").selectExpr(
            "bucket", f"explode({cells}) AS tile", "doc_id"
        )
        for side, cells in ((unmatched, row_cells), (tiled, column_cells))
    )
    return rows.union(columns).distinct()


def _find_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return each distinct set that has a match as ``node``, with the smallest id in its component as ``root``."""
    members = _build_buckets(sets, percent)
    components = connected_components(
        _join_tiles(_assign_first_pass_tiles(members), sets, percent)
    )
    assignments = replace_materialized(
        members, _assign_second_pass_tiles(members, components), "seats"
    )
    if not assignments.isEmpty():
        first_pass = components
        components = connected_components(
            components.union(_join_tiles(assignments, sets, percent))
        )
        drop_materialized(first_pass)
    drop_materialized(assignments)
    return components


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's shingles are its distinct runs of ``width`` words, or the whole sequence if it is shorter.
    Two documents are linked if their Jaccard similarity is at least ``percent`` percent. Identical sets are
    deduplicated before the join under their smallest id, which is returned as ``class_id``. Shingles are
    compared by fingerprint.

    A null text or one without words has an empty set and matches nothing. Rows without an id are
    dropped, and duplicate ids count once.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("The width must be positive, and the percentage from 1 to 100")
    docs = corpus.select_texts(docs)
    # A set with a shingle unique to it cannot equal any other set, so include its id in the digest.
    dedup_key = "concat(tokens, binary(if(length(tokens) < 8 * size, format_string('%21d', doc_id), '')))"
    digest = expr(f"if(length(tokens) > 0, unhex(sha2({dedup_key}, 256)), NULL)")
    sets = materialize(
        build_ordered_sets(docs, width, percent).withColumn("digest", digest),
        "shingle-sets",
    )
    candidates = sets.filter("digest IS NOT NULL")
    canonical_ids = candidates.groupBy("digest").agg(expr("min(doc_id) AS class_id"))
    doc_classes = salted_join(
        candidates.select("doc_id", "digest"), canonical_ids, "digest"
    )
    doc_classes = materialize(doc_classes.drop("digest"), "classes")
    distinct_sets = materialize(
        corpus.only(candidates.drop("digest"), doc_classes.filter("doc_id = class_id")),
        "distinct-sets",
    )
    components = _find_components(distinct_sets, percent)

    doc_roots = salted_join(
        doc_classes, components.toDF("class_id", "root"), "class_id"
    ).drop("class_id")
    result = (
        docs.select("doc_id")
        .join(sets.select("doc_id", "size"), "doc_id", "left")
        .join(doc_classes, "doc_id", "left")
        .join(doc_roots, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(size, 0) AS n_shingles",
            "coalesce(root, class_id, doc_id) AS component_id",
            "coalesce(class_id, doc_id) AS class_id",
        )
    )
    result = materialize(result, "near-duplicates")
    drop_materialized(sets, doc_classes, distinct_sets, components)
    return result
