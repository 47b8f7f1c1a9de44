"""Build a sharded vocabulary of any size and encode texts as word ids.

Texts are split into *blocks*, each with its own dictionary of distinct words. Only the dictionaries are
shuffled to the vocabulary shards, so a word that makes up a third of the corpus still costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from tillwise.llm.arrays import downcast_indices, split_batches
from tillwise.llm.packets import PACKET_SCHEMA, scatter, gather, pack, unpack
from tillwise.llm.shard_files import query_shards, for_each_shard, save_shard
from tillwise.llm.words import tokens
from tillwise.sources.scratch import materialize, replace_materialized

BLOCK_BYTES = 6 << 20


def _tokenize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BLOCK_BYTES):
        hashes, offsets = tokens(batch["text"])
        encoded = pa.array(hashes).dictionary_encode()
        indices = encoded.indices.to_numpy()
        counts = np.bincount(indices)
        # Give frequent words the smallest indices, which compress best.
        frequency_order = np.argsort(-counts, kind="stable")
        yield pa.record_batch(
            {
                "body": [
                    pack(
                        batch["doc_id"].to_numpy(),
                        offsets,
                        np.argsort(frequency_order)[indices],
                    )
                ],
                "words": [
                    pack(
                        encoded.dictionary.to_numpy()[frequency_order],
                        counts[frequency_order],
                    )
                ],
                "n_words": [len(counts)],
            }
        )


def word_blocks(docs: DataFrame) -> DataFrame:
    """Materialize numbered token blocks. ``body`` holds document ids, offsets and each token's index into ``words``."""
    blocks = docs.select("doc_id", "text").mapInArrow(
        _tokenize_blocks, "body binary, words binary, n_words long"
    )
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "word-blocks"
    )


def _partition_words(
    batches: Iterable[pa.RecordBatch], shards: int, with_counts: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, packet in zip(
            batch["block"].to_pylist(), batch["words"], strict=True
        ):
            words, counts = unpack(packet.as_buffer())
            request_columns = np.full(len(words), block), words, np.arange(len(words))
            yield scatter(
                words % shards,
                shards,
                *((words, counts) if with_counts else request_columns),
            )


def _build_word_packets(blocks: DataFrame, shards: int, with_counts: bool) -> DataFrame:
    partition_fn = partial(_partition_words, shards=shards, with_counts=with_counts)
    return blocks.select("block", "words").mapInArrow(partition_fn, PACKET_SCHEMA)


def _build_vocabulary_shard(
    shard: int, packets: pa.Table, shards: int, folder: str
) -> pa.RecordBatch:
    block_words, block_counts = gather(packets, 2)
    words, inverse_indices = np.unique(block_words, return_inverse=True)
    counts = np.bincount(inverse_indices, block_counts).astype(np.int64)
    # Interleave ids across shards, most frequent words first, to roughly order them by frequency without a global sort.
    ids = np.argsort(np.argsort(-counts, kind="stable")) * shards + shard + 1
    save_shard(folder, shard, [words, downcast_indices(ids), downcast_indices(counts)])
    return pa.record_batch({"tokens": [int(counts.sum())], "words": [len(words)]})


def get_shard_for_id(ids: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard that assigned each word id."""
    return (ids - 1) % shards


def count_words(blocks: DataFrame, folder: str, shards: int) -> tuple[int, int]:
    """Write shards of sorted words with their ids and counts. Return the token count and vocabulary size."""
    build_shard = partial(_build_vocabulary_shard, shards=shards, folder=folder)
    totals = for_each_shard(
        _build_word_packets(blocks, shards, with_counts=True),
        shards,
        build_shard,
        "tokens long, words long",
    )
    return tuple(totals.groupBy().sum("tokens", "words").first())


class _VocabularyShard:
    def __init__(self, arrays: Sequence[np.ndarray]) -> None:
        self._words, *self._facts = arrays

    def look_up(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        words, block_indices = columns
        shard_indices = pd.Index(self._words).get_indexer(words)
        return [
            block_indices,
            *[np.append(stat_column, 0)[shard_indices] for stat_column in self._facts],
        ]


def _attach_word_stats(block: pa.Table, answers: pa.Table) -> pa.Table:
    _, block_indices, *stat_columns = gather(answers)
    word_stats = np.empty((len(stat_columns), len(block_indices)), np.int64)
    word_stats[:, block_indices] = stat_columns
    return pa.table(
        {"block": block["block"], "body": block["body"], "facts": [pack(*word_stats)]}
    )


def with_word_stats(blocks: DataFrame, folder: str, shards: int) -> DataFrame:
    """Replace materialized blocks with ones whose ``facts`` hold each word's vocabulary columns, or 0 if unknown.

    Block ids are remapped to a compact range so that lookup responses can be routed to them.
    """
    partition_id = "(block >> 33)"
    row_index = "(block & (1L << 33) - 1)"
    num_partitions, max_rows = blocks.selectExpr(
        *[f"coalesce(max({expr}), 0) + 1" for expr in (partition_id, row_index)]
    ).first()
    renumbered = blocks.withColumn(
        "block", F.expr(f"{partition_id} * {max_rows} + {row_index}")
    )
    responses = query_shards(
        _build_word_packets(renumbered, shards, with_counts=False),
        folder,
        _VocabularyShard,
        shards,
        num_partitions * max_rows,
    )
    cogrouped = (
        renumbered.select("block", "body")
        .groupBy("block")
        .cogroup(responses.groupBy("target"))
    )
    return replace_materialized(
        blocks,
        cogrouped.applyInArrow(
            _attach_word_stats, "block long, body binary, facts binary"
        ),
        "id-blocks",
    )
