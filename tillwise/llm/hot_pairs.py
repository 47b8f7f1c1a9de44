"""Skew handling for word pairs that are too frequent for all their continuations to fit in one trie shard.

The continuations of a hot pair are partitioned across all shards by the third word. No single shard then
sees all of its occurrences, so its exact statistics are stored in a small table that every task can read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from tillwise.llm.arrays import GOLDEN_RATIO_64
from tillwise.llm.ngram_trie import quantise
from tillwise.llm.packets import unpack

MAX_HOT_PAIRS = 1 << 20
# Minimum count for a block to report a pair. The choice of hot pairs affects load balancing only, not scores.
MIN_HOT_COUNT_PER_BLOCK = 16


class HotPairs(NamedTuple):
    """Lookup table of each hot pair's key, first word id, count, and quantised discounted probability and back-off weight."""

    keys: np.ndarray
    first_ids: np.ndarray
    counts: np.ndarray
    shares: np.ndarray
    backoffs: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hot pairs in ``keys`` and their row indices in this table."""
        rows = pd.Index(self.keys).get_indexer(keys if len(self.keys) else [])
        return np.flatnonzero(rows >= 0), rows[rows >= 0]


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of integers to 64-bit keys whose upper 32 bits are evenly distributed."""
    keys = first * GOLDEN_RATIO_64.view(np.int64)
    keys += second
    keys *= GOLDEN_RATIO_64.view(np.int64)
    return keys


def _iter_block_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's word ids, word counts, per-token word indices and token positions excluding end markers."""
    for batch in batches:
        for body, word_stats in zip(batch["body"], batch["facts"], strict=True):
            _, offsets, word_indices = unpack(body.as_buffer())
            yield *unpack(word_stats.as_buffer()), word_indices, np.delete(
                np.arange(len(word_indices)), offsets[1:] - 1
            )


def _find_frequent_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, _, word_indices, positions in _iter_block_pairs(batches):
        pairs, counts = np.unique(
            word_indices[positions - 1] * len(ids) + word_indices[positions],
            return_counts=True,
        )
        first, second = np.divmod(pairs[counts >= MIN_HOT_COUNT_PER_BLOCK], len(ids))
        yield pa.record_batch(
            {
                "key": hash_pairs(ids[first], ids[second]),
                "count": counts[counts >= MIN_HOT_COUNT_PER_BLOCK],
            }
        )


def _extract_continuations(
    batches: Iterable[pa.RecordBatch], hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    for ids, counts, word_indices, positions in _iter_block_pairs(batches):
        keys = hash_pairs(
            ids[word_indices[positions - 1]], ids[word_indices[positions]]
        )
        is_hot = pd.Index(keys).isin(hot.value)
        first = word_indices[positions[is_hot] - 1]
        third = word_indices[positions[is_hot] + 1]
        yield pa.record_batch(
            {
                "key": keys[is_hot],
                "id": ids[first],
                "total": counts[first],
                "third": ids[third],
            }
        )


def find_hot_pairs(blocks: DataFrame, min_count: int, discount: float) -> HotPairs:
    """Return the most frequent word pairs that occur at least ``min_count`` times in the training blocks."""
    totals = (
        blocks.mapInArrow(_find_frequent_pairs, "key long, count long")
        .groupBy("key")
        .agg(expr("sum(count) AS n"))
    )
    top_pairs = (
        totals.filter(col("n") >= min_count)
        .orderBy(desc("n"), "key")
        .limit(MAX_HOT_PAIRS)
    )
    keys = top_pairs.toArrow()["key"].to_numpy()
    if not len(keys):
        return HotPairs(*[keys] * len(HotPairs._fields))
    extract_continuations = partial(
        _extract_continuations, hot=blocks.sparkSession.sparkContext.broadcast(keys)
    )
    pair_stats = (
        blocks.mapInArrow(
            extract_continuations, "key long, id long, total long, third long"
        )
        .groupBy("key", "id", "total")
        .agg(count("*"), count_distinct("third"))
    )
    keys, ids, totals, counts, continuation_counts = (
        column.to_numpy() for column in pair_stats.toArrow().columns
    )
    return HotPairs(
        keys,
        ids,
        counts,
        quantise((counts - discount) / totals),
        quantise(discount * continuation_counts / counts),
    )
