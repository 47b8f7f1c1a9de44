"""Log-probability scoring with an n-gram model of a whole corpus, stored in Elias-Fano tries.

The model uses interpolated absolute discounting over an additively smoothed unigram model::

    p(word | context) = share(context, word) + backoff(context) * p(word | shorter context)

The discounted probability (``share``) and the back-off weight are each quantised to one byte, so sums
above 1 are clipped to 1. No n-grams are pruned, so the model grows with the corpus and is never collected
on one machine. N-grams are sharded by their first *two* words to avoid skew from frequent words, and
``hot_pairs`` handles skew from frequent pairs. Each block of text sends its distinct n-gram windows to
the shards and combines the lookup results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import corpus
from tillwise.llm.arrays import run_start_mask, downcast_indices
from tillwise.llm.hot_pairs import HotPairs, find_hot_pairs, hash_pairs
from tillwise.llm.ngram_trie import (
    PROBABILITIES,
    Trie,
    build_trie,
    distinct_windows,
    quantise,
)
from tillwise.llm.packets import (
    PACKET_SCHEMA,
    scatter,
    gather,
    opened,
    shard_count,
    unpack,
)
from tillwise.llm.shard_files import (
    query_shards,
    for_each_shard,
    open_shard,
    save_shard,
)
from tillwise.llm.vocabulary import (
    count_words,
    get_shard_for_id,
    with_word_stats,
    word_blocks,
)
from tillwise.sources import files
from tillwise.sources.scratch import drop_materialized, materialize, new_scratch_path

ENTRIES_PER_SHARD = 1_000_000
PSEUDO_COUNT = 0.1

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class TrieModel:
    """Metadata of a trained model: its location, sharding, training token count and vocabulary size."""

    folder: str
    order: int
    discount: float
    word_shards: int
    trie_shards: int
    tokens: int
    words: int

    def hot_pairs(self) -> HotPairs:
        """Load the pairs whose continuations are partitioned across all shards."""
        return HotPairs(*open_shard(f"{self.folder}/pairs", 0))


class _TokenBlock:
    """A block's tokens and its distinct n-gram windows. Each token's window starts at the preceding token."""

    def __init__(
        self, body: pa.BinaryScalar, facts: pa.BinaryScalar, model: TrieModel
    ) -> None:
        self.doc_ids, self.bounds, self.entries = unpack(body.as_buffer())
        ids, *self.facts = unpack(facts.as_buffer())
        # Dense ranks preserve id order and are small enough to pack a whole window into one sort key.
        id_by_rank, ranks = np.unique(np.append(ids, 0), return_inverse=True)
        is_end_marker = np.zeros(len(self.entries), bool)
        is_end_marker[self.bounds[1:] - 1] = True
        token_ranks = downcast_indices(ranks)[self.entries]
        columns = [np.roll(token_ranks, 1), token_ranks]
        while len(columns) < model.order:
            columns.append(np.where(is_end_marker, 0, np.roll(columns[-1], -1)))
        self.places, self.window_of_token = distinct_windows(columns)
        self.windows = [
            downcast_indices(id_by_rank)[column[self.places]] for column in columns
        ]
        keys = hash_pairs(*self.windows[:2])
        self.hot_windows, self.hot_rows = model.hot_pairs().find(keys)
        if model.order > 2:
            keys[self.hot_windows] = hash_pairs(
                keys[self.hot_windows], self.windows[2][self.hot_windows]
            )
        shard_ids = (keys.view(np.uint64) >> 32) * model.trie_shards >> 32
        self.shards = shard_ids.astype(np.min_scalar_type(model.trie_shards))


def _scatter_windows(
    batches: Iterable[pa.RecordBatch], model: TrieModel, with_counts: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, body, word_stats in zip(
            batch["block"].to_pylist(), batch["body"], batch["facts"], strict=True
        ):
            block = _TokenBlock(body, word_stats, model)
            if with_counts:
                first_word_counts = block.facts[0][block.entries[block.places - 1]]
                columns = (
                    *block.windows,
                    np.bincount(block.window_of_token),
                    first_word_counts,
                )
            else:
                columns = np.broadcast_to(block_id, len(block.shards)), *block.windows
            yield scatter(block.shards, model.trie_shards, *columns)


def _write_trie(shard: int, packets: pa.Table, model: TrieModel) -> pa.RecordBatch:
    """Write one trie shard, and send each first word's number of distinct successors to its vocabulary shard."""
    *windows, counts, first_word_counts = gather(packets, model.order + 2)
    rows, window_ids = distinct_windows(windows)
    windows, first_word_counts = [
        column[rows] for column in windows
    ], first_word_counts[rows]
    counts = np.bincount(window_ids, counts).astype(np.int64)
    hot_pairs = model.hot_pairs()
    pair_counts = np.zeros_like(counts)
    hot_windows, hot_rows = hot_pairs.find(hash_pairs(*windows[:2]))
    pair_counts[hot_windows] = hot_pairs.counts[hot_rows]
    save_shard(
        f"{model.folder}/tries",
        shard,
        build_trie(windows, counts, [first_word_counts, pair_counts], model.discount),
    )
    is_local_pair_start = (run_start_mask(windows[0]) | run_start_mask(windows[1])) & (
        pair_counts == 0
    )
    ids, successor_counts = np.unique(
        windows[0][is_local_pair_start], return_counts=True
    )
    return scatter(
        get_shard_for_id(ids, model.word_shards),
        model.word_shards,
        ids,
        successor_counts,
    )


def _write_vocabulary_shard(
    shard: int, packets: pa.Table, model: TrieModel, counted: str
) -> pa.RecordBatch:
    """Write one vocabulary shard, adding back-off weights to the word counts stored under ``counted``."""
    words, ids, counts = open_shard(counted, shard)
    hot_ids = model.hot_pairs().first_ids
    successors_by_rank = np.zeros(len(ids), np.int64)
    for first_ids, successor_counts in chain(
        opened(packets), [(hot_ids[np.isin(hot_ids, ids)], 1)]
    ):
        np.add.at(
            successors_by_rank, (first_ids - 1) // model.word_shards, successor_counts
        )
    successor_counts = successors_by_rank[(ids - 1) // model.word_shards]
    save_shard(
        f"{model.folder}/words",
        shard,
        [words, ids, counts, quantise(model.discount * successor_counts / counts)],
    )
    return pa.record_batch({"shard": [shard]})


def train(
    docs: DataFrame, folder: str | None = None, order: int = 3, discount: float = 0.9
) -> TrieModel:
    """Train a model on all n-grams of ``docs`` and save it in a new ``folder`` on shared storage.

    If ``folder`` is omitted, the model is saved to a scratch path that lasts for this application only.

    A text's tokens are its words plus one end marker; a null or empty text has only the end marker.
    See ``corpus`` for how document ids are handled. With no documents, every token has probability 1.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "The order must be 2 or more, and the discount between 0 and 1"
        )
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "trie-model")
    if files.list_directory(spark, folder):
        raise FileExistsError(folder)
    blocks = word_blocks(corpus.select_texts(docs))
    word_shards = shard_count(
        blocks.groupBy().sum("n_words").first()[0] or 0, ENTRIES_PER_SHARD
    )
    with files.temporary_folder(
        spark, new_scratch_path(spark, "word-counts")
    ) as temp_dir:
        word_counts_uri = files.qualify_uri(spark, temp_dir)
        num_tokens, vocab_size = count_words(blocks, word_counts_uri, word_shards)
        trie_shards = shard_count(num_tokens, ENTRIES_PER_SHARD)
        model = TrieModel(
            files.qualify_uri(spark, folder),
            order,
            discount,
            word_shards,
            trie_shards,
            num_tokens,
            vocab_size,
        )
        blocks = with_word_stats(blocks, word_counts_uri, word_shards)
        save_shard(
            f"{model.folder}/pairs",
            0,
            find_hot_pairs(blocks, ENTRIES_PER_SHARD, discount),
        )
        windows = blocks.mapInArrow(
            partial(_scatter_windows, model=model, with_counts=True), PACKET_SCHEMA
        )
        successor_counts = for_each_shard(
            windows, model.trie_shards, partial(_write_trie, model=model), PACKET_SCHEMA
        )
        write_vocabulary = partial(
            _write_vocabulary_shard, model=model, counted=word_counts_uri
        )
        for_each_shard(
            successor_counts, word_shards, write_vocabulary, "shard long"
        ).count()
    drop_materialized(blocks)
    files.write_json(spark, f"{folder}/model.json", asdict(model))
    return model


def load(spark: SparkSession, folder: str) -> TrieModel:
    """Load the model that ``train`` saved in ``folder``."""
    metadata = files.read_json(spark, f"{folder}/model.json")
    return TrieModel(**{**metadata, "folder": files.qualify_uri(spark, folder)})


def _score_block(row: pa.Table, responses: pa.Table, model: TrieModel) -> pa.Table:
    block = _TokenBlock(row["body"][0], row["facts"][0], model)
    # Each shard returns its results in the order in which the windows were sent.
    shard_ids, *response_columns = gather(responses)
    response_indices = np.empty(len(shard_ids), np.int64)
    response_indices[np.argsort(block.shards, kind="stable")] = np.argsort(
        shard_ids.astype(block.shards.dtype), kind="stable"
    )
    codes = np.array(response_columns, np.uint8).take(response_indices, axis=1)
    hot_pairs = model.hot_pairs()
    codes[:2, block.hot_windows] = (
        hot_pairs.shares[block.hot_rows],
        hot_pairs.backoffs[block.hot_rows],
    )

    counts, backoffs = block.facts
    unigram_probs = (counts + PSEUDO_COUNT) / (
        model.tokens + PSEUDO_COUNT * (model.words + 1)
    )
    token_probs = unigram_probs[block.entries]
    backoffs = backoffs.astype(np.uint8)[block.entries]
    for lag in range(model.order - 1):
        shares, next_backoffs = (
            np.roll(code[block.window_of_token], lag)
            for code in codes[2 * lag : 2 * lag + 2]
        )
        token_probs *= PROBABILITIES[np.roll(backoffs, 1)]
        token_probs += PROBABILITIES[shares]
        backoffs = next_backoffs
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": np.diff(block.bounds),
            "n_known": np.add.reduceat((counts > 0)[block.entries], block.bounds[:-1]),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[block.entries], block.bounds[:-1]
            ),
            "score": np.add.reduceat(
                np.log10(np.minimum(token_probs, 1)), block.bounds[:-1]
            ),
        }
    )


def score(docs: DataFrame, model: TrieModel) -> DataFrame:
    """Compute each document's log10 probability under the full model (``score``) and its unigrams (``base_score``).

    ``n_tokens`` counts words plus the end marker, and ``n_known`` counts those seen in training. A null or empty
    text is scored as the end marker alone. Rows without an id are dropped, and duplicate ids count once.
    """
    blocks = with_word_stats(
        word_blocks(corpus.select_texts(docs)),
        f"{model.folder}/words",
        model.word_shards,
    )
    windows = blocks.mapInArrow(
        partial(_scatter_windows, model=model, with_counts=False), PACKET_SCHEMA
    )
    num_blocks = blocks.selectExpr("coalesce(max(block), 0) + 1").first()[0]
    responses = materialize(
        query_shards(
            windows, f"{model.folder}/tries", Trie, model.trie_shards, num_blocks
        ),
        "trie-answers",
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("target"))
    scores = materialize(
        cogrouped.applyInArrow(
            lambda row, results: _score_block(row, results, model), _SCORES_SCHEMA
        ),
        "scores",
    )
    drop_materialized(blocks, responses)
    return scores
