"""Build the shingle sets of a corpus in a global order of ascending document frequency.

All shingles are counted exactly. Shingles unique to one document sort first and can never match, so
only their count is kept. The rest are encoded as *tokens*: the log2 of the document frequency in the
high bits, and the remainder of the fingerprint in the low bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tillwise.llm import corpus
from tillwise.llm.arrays import (
    lengths_to_offsets,
    list_sums,
    mix64,
    parent_indices,
    run_offsets,
    split_batches,
    string_array,
)
from tillwise.llm.packets import PACKET_SCHEMA, scatter, deliver, gather, shard_count
from tillwise.llm.words import shingle_sets, sort_lists

TEXT_BYTES_PER_SHARD = 8 << 20
# A shingle is hot if it occurs in at least this many documents of one slice. The most frequent are broadcast.
MIN_HOT_COUNT_PER_SLICE = 8
MAX_HOT_SHINGLES = 1 << 17

_SLICE_BYTES = 6 << 20
_SHARDS_PER_DOC_PARTITION = 4
_MAGNITUDE_SHIFT = 57
_SIZES, _TOKENS = range(2)


def _find_hot_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        shingles = np.sort(shingle_sets(batch["text"], width)[0].view(np.int64))
        runs = run_offsets(shingles)
        hot = np.flatnonzero(np.diff(runs) >= MIN_HOT_COUNT_PER_SLICE)
        yield pa.record_batch(
            {"shingle": shingles[runs[hot]], "holders": runs[hot + 1] - runs[hot]}
        )


def _broadcast_hot_shingles(docs: DataFrame, width: int) -> Broadcast:
    """Broadcast skewed shingles with lower bounds on their counts. The selection does not affect which pairs match."""
    candidates = docs.select("text").mapInArrow(
        partial(_find_hot_shingles, width=width), "shingle long, holders long"
    )
    totals = candidates.groupBy("shingle").agg(expr("sum(holders) AS holders"))
    top_shingles = (
        totals.orderBy(desc("holders"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()
    )
    return docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in top_shingles.columns]
    )


def _scatter_shingles(
    batches: Iterable[pa.RecordBatch], width: int, hot: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles across shards, salting hot shingles with the document id to avoid skew."""
    hot_shingles = pd.Index(hot.value[0])
    for batch in split_batches(batches, _SLICE_BYTES):
        shingles, offsets = shingle_sets(batch["text"], width)
        doc_ids = batch["doc_id"].to_numpy()[parent_indices(offsets)]
        hot_indices = np.flatnonzero(
            hot_shingles.get_indexer(shingles.view(np.int64)) >= 0
        )
        keys = shingles >> 32
        keys[hot_indices] = mix64(doc_ids[hot_indices]) >> 32
        yield scatter(keys * shards >> 32, shards, doc_ids, shingles)


def _count_shard_shingles(
    packets: pa.Table, hot: Broadcast, doc_partitions: int
) -> pa.Table:
    """Emit each document's shingle count in this shard and its shared tokens, partitioned by document id."""
    doc_ids, shingles = gather(packets, 2)
    order = np.argsort(shingles)
    runs = run_offsets(shingles[order])
    counts, (hot_shingles, hot_counts) = np.diff(runs), hot.value
    distinct_shingles = shingles[order[runs[:-1]]]
    positions = np.minimum(
        np.searchsorted(distinct_shingles, hot_shingles), len(distinct_shingles) - 1
    )
    is_in_shard = distinct_shingles[positions] == hot_shingles
    counts[positions[is_in_shard]] = hot_counts[is_in_shard]
    doc_freqs = np.empty(len(shingles), np.int64)
    doc_freqs[order] = np.repeat(counts, np.diff(runs))

    shared = np.flatnonzero(doc_freqs > 1)
    magnitudes = np.log2(doc_freqs[shared]).astype(np.int64)
    tokens = (
        magnitudes << _MAGNITUDE_SHIFT | shingles[shared] & (1 << _MAGNITUDE_SHIFT) - 1
    )
    doc_offsets = run_offsets(doc_ids)
    size_doc_ids = doc_ids[doc_offsets[:-1]]
    return pa.Table.from_batches(
        [
            scatter(
                mix64(size_doc_ids) % doc_partitions,
                doc_partitions,
                size_doc_ids,
                np.diff(doc_offsets),
                kind=_SIZES,
            ),
            scatter(
                mix64(doc_ids[shared]) % doc_partitions,
                doc_partitions,
                doc_ids[shared],
                tokens,
                kind=_TOKENS,
            ),
        ]
    )


def _assemble_sets(packets: pa.Table, percent: int) -> pa.Table:
    size_doc_ids, counts = gather(packets, 2, _SIZES)
    doc_ids, inverse = np.unique(size_doc_ids, return_inverse=True)
    sizes = np.bincount(inverse, counts).astype(np.int64)
    token_doc_ids, tokens = gather(packets, 2, _TOKENS)
    order = np.argsort(token_doc_ids)
    shared_counts = np.diff(
        np.searchsorted(token_doc_ids[order], doc_ids), append=len(token_doc_ids)
    )
    is_candidate = 100 * shared_counts >= percent * sizes
    keep_mask = np.repeat(is_candidate, shared_counts)
    tokens = tokens[order[keep_mask]]
    offsets = lengths_to_offsets(
        list_sums(keep_mask, lengths_to_offsets(shared_counts))
    )
    sort_lists(tokens, offsets)
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "tokens": string_array(tokens, 8 * offsets, pa.binary()),
        }
    )


def build_ordered_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each non-empty set's ``size`` and its shared ``tokens``, packed as ascending 64-bit integers.

    A set that shares less than ``percent`` of its shingles with the rest of the corpus gets no tokens,
    because it cannot reach the similarity threshold with any other set.
    """
    shards = shard_count(corpus.total_text_bytes(docs), TEXT_BYTES_PER_SHARD)
    doc_partitions = shard_count(shards, _SHARDS_PER_DOC_PARTITION)
    hot = _broadcast_hot_shingles(docs, width)
    shingles = deliver(
        docs.mapInArrow(
            partial(_scatter_shingles, width=width, hot=hot, shards=shards),
            PACKET_SCHEMA,
        ),
        shards,
    )
    counted = shingles.groupBy("target").applyInArrow(
        lambda packets: _count_shard_shingles(packets, hot, doc_partitions),
        PACKET_SCHEMA,
    )
    by_doc_partition = deliver(counted, doc_partitions).groupBy("target")
    return by_doc_partition.applyInArrow(
        lambda packets: _assemble_sets(packets, percent),
        "doc_id long, size long, tokens binary",
    )
