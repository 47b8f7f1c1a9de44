"""Find short benchmark items in long documents using a size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is tiny even if the document contains the
whole item. Items are therefore partitioned by size, and for each partition documents are split into
windows about as long as its items. The containment threshold then gives a lower bound on the probability
that an item and some window share a MinHash value, which determines the partition's number of hash
functions (following Zhu et al., "LSH Ensemble", 2016). The bound holds regardless of where the item's
shingles occur in the document. Candidates are verified against the exact word shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillwise.llm import corpus
from tillwise.llm.arrays import (
    lengths_to_offsets,
    list_array,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    split_batches,
)
from tillwise.llm.packets import shard_count
from tillwise.llm.words import shingle_sets, shingles
from tillwise.operators.ranking import with_running_aggregates
from tillwise.sources.scratch import materialize

# Items are broadcast in blocks of this size, and each block requires one scan of the documents.
BLOCK_BYTES = 32 << 20

_SLICE_BYTES = 1 << 19
_FILTER_BITS = 20
_SIGNATURES_SCHEMA = "item_id long, text string, window int, signature array<long>"
_MATCHES_SCHEMA = "doc_id long, item_id long, item_shingles long, shared_shingles long"


def required_hash_count(window: int, percent: int, miss_rate: float) -> int:
    """Return the number of hash functions needed to keep the false negative rate within ``miss_rate``.

    The bound applies to contained items of ``window`` to ``2 * window - 1`` shingles. A hash function
    detects an item if a shared shingle has the minimum hash over the union of the item and its window.
    """
    hit_prob = max(percent / 100 * window / (2 * window - 1), 1 / (3 * window - 2))
    return math.ceil(math.log(miss_rate) / math.log1p(-hit_prob)) if hit_prob < 1 else 1


def _hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which defines a permutation of the 64-bit hashes."""
    return mix64(np.arange(1, count + 1)) | 1


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], width: int, percent: int, miss_rate: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        hashes, offsets = shingle_sets(batch["text"], width)
        sizes = np.diff(offsets)
        windows = 2 ** np.frexp(sizes)[1] // 2
        for window in np.unique(windows[sizes > 0]).tolist():
            rows = np.flatnonzero(windows == window)
            item_hashes, starts = (
                hashes[concat_ranges(offsets[rows], sizes[rows])],
                lengths_to_offsets(sizes[rows])[:-1],
            )
            multipliers = _hash_multipliers(
                required_hash_count(window, percent, miss_rate)
            )
            minhashes = np.column_stack(
                [
                    np.minimum.reduceat(item_hashes * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
            signatures = list_array(
                minhashes.view(np.int64).ravel(),
                len(multipliers) * np.arange(len(rows) + 1),
            )
            items = batch.take(rows).append_column(
                "window", pa.array(windows[rows], pa.int32())
            )
            yield items.append_column("signature", signatures)


class _MinHashIndex:
    """Inverted index from MinHash values to the items of one size partition."""

    def __init__(self, items: pa.Table, window: int) -> None:
        rows = np.flatnonzero(items["window"].to_numpy() == window)
        minhashes = items["signature"].take(rows).combine_chunks().flatten().to_numpy()
        self.hashes = len(minhashes) // len(rows)
        order = np.argsort(minhashes)
        self._items = rows[order // self.hashes]
        self._bounds = run_offsets(minhashes[order])
        self._minima = pd.Index(minhashes[order[self._bounds[:-1]]])
        self._mask = (1 << min(len(minhashes).bit_length() + 6, _FILTER_BITS)) - 1
        self._maybe = np.zeros(self._mask + 1, bool)
        self._maybe[minhashes & self._mask] = True

    def collisions(self, minhashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return paired window and item indices where the item's signature contains the window's MinHash."""
        window_idx = np.flatnonzero(self._maybe[minhashes & self._mask])
        slots = self._minima.get_indexer(minhashes[window_idx])
        window_idx = window_idx[slots >= 0]
        slots = slots[slots >= 0]
        counts = self._bounds[slots + 1] - self._bounds[slots]
        return (
            np.repeat(window_idx, counts),
            self._items[concat_ranges(self._bounds[slots], counts)],
        )


def _find_candidate_pairs(
    texts: pa.Array, partitions: dict[int, _MinHashIndex], width: int
) -> np.ndarray:
    """Return sorted, distinct ``(row, item)`` pairs. Windows cross text boundaries, so one may yield several rows."""
    hashes, offsets = shingles(texts, width)
    max_window = max(partitions)
    padded = np.append(hashes, hashes[-1:].repeat(-len(hashes) % max_window))
    hits = []
    for hash_idx, multiplier in enumerate(
        _hash_multipliers(max(partition.hashes for partition in partitions.values()))
    ):
        minhashes = padded * multiplier
        for window in (1 << level for level in range(max_window.bit_length())):
            minhashes = (
                np.minimum(minhashes[::2], minhashes[1::2]) if window > 1 else minhashes
            )
            if window in partitions and hash_idx < partitions[window].hashes:
                window_idx, items = partitions[window].collisions(
                    minhashes.view(np.int64)
                )
                hits.append(
                    (
                        window_idx * window,
                        np.minimum(window_idx * window + window, len(hashes)) - 1,
                        items,
                    )
                )
    first, last, items = map(np.concatenate, zip(*hits, strict=True))
    first, last = (
        np.searchsorted(offsets, positions, "right") - 1 for positions in (first, last)
    )
    counts = last - first + 1
    return np.unique(
        np.column_stack(
            [
                concat_ranges(first, counts),
                items[parent_indices(lengths_to_offsets(counts))],
            ]
        ),
        axis=0,
    )


def _word_shingles(text: pa.StringScalar, width: int) -> set[tuple[bytes, ...]]:
    words = text.as_buffer().to_pybytes().lower().split()
    return set(zip(*[words[i:] for i in range(width)], strict=False)) or {tuple(words)}


def _find_matches(
    batches: Iterable[pa.RecordBatch], block: Broadcast, width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    items = block.value
    partitions = {
        window: _MinHashIndex(items, window)
        for window in items["window"].unique().to_pylist()
    }
    for batch in split_batches(batches, _SLICE_BYTES):
        matches = []
        candidates = (
            _find_candidate_pairs(batch["text"], partitions, width).tolist()
            if partitions
            else []
        )
        for row, pairs in groupby(candidates, lambda pair: pair[0]):
            doc_shingles = _word_shingles(batch["text"][row], width)
            for _, item in pairs:
                item_shingles = _word_shingles(items["text"][item], width)
                if 100 * len(item_shingles & doc_shingles) >= percent * len(
                    item_shingles
                ):
                    matches.append(
                        (
                            row,
                            item,
                            len(item_shingles),
                            len(item_shingles & doc_shingles),
                        )
                    )
        if matches:
            doc_rows, item_rows, item_sizes, shared_counts = map(
                pa.array, zip(*matches, strict=True)
            )
            columns = [
                batch["doc_id"].take(doc_rows),
                items["item_id"].take(item_rows).combine_chunks(),
                item_sizes,
                shared_counts,
            ]
            yield pa.record_batch(columns, _MATCHES_SCHEMA.split()[::2])


def _split_into_blocks(items_df: DataFrame) -> Iterator[DataFrame]:
    """Split materialized items into blocks that exceed ``BLOCK_BYTES`` by at most one item."""
    size_expr = "octet_length(text) + 8L * size(signature)"
    num_blocks = shard_count(
        items_df.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0], BLOCK_BYTES
    )
    if num_blocks == 1:
        yield items_df
        return
    cumulative_df = with_running_aggregates(
        items_df, ["item_id", "md5(text)"], {"so_far": size_expr}
    )
    blocks_df = materialize(
        cumulative_df.withColumn("block", expr(f"(so_far - 1) DIV {BLOCK_BYTES}")),
        "item-blocks",
    )
    for block_id in range(num_blocks):
        yield blocks_df.filter(col("block") == block_id).select(items_df.columns)


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``(doc_id, item_id)`` pairs where the document contains at least ``percent`` of the item's shingles.

    Every pair is verified and has exact counts and ``containment``. A true pair is missed with probability
    at most ``miss_rate``. Documents are not shuffled. A text of fewer than ``width`` words is one shingle.

    A null text or one without words matches nothing. Documents with a null id are dropped, and the rest are
    deduplicated by ``doc_id``. Items are deduplicated by id and text, and their id may be null.
    """
    if width < 1 or not 0 < percent <= 100 or not 0 < miss_rate < 1:
        raise ValueError(
            "The width must be positive, the percentage from 1 to 100, and the miss rate a probability"
        )
    docs_df, sc = corpus.select_texts(docs_df), docs_df.sparkSession.sparkContext
    items_df = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "coalesce(text, '') AS text"
    ).distinct()
    signature_fn = partial(
        _compute_signatures, width=width, percent=percent, miss_rate=miss_rate
    )
    match_dfs = []
    for block_df in _split_into_blocks(
        materialize(items_df.mapInArrow(signature_fn, _SIGNATURES_SCHEMA), "items")
    ):
        broadcast_block = sc.broadcast(block_df.toArrow())
        match_fn = partial(
            _find_matches, block=broadcast_block, width=width, percent=percent
        )
        match_dfs.append(
            materialize(docs_df.mapInArrow(match_fn, _MATCHES_SCHEMA), "leaks")
        )
        broadcast_block.unpersist()
    return reduce(DataFrame.union, match_dfs).withColumn(
        "containment", expr("shared_shingles / item_shingles")
    )
