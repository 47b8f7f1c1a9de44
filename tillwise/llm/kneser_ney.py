"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), stored as a table.

For an n-gram with adjusted count ``a`` after context ``h``::

    p(word | h) = (a - discount(a)) / total(h) + backoff(h) * p(word | shorter h)

For each training n-gram, the model stores the change in log probability relative to backing off, plus
the log of the n-gram's own back-off weight, which applies to the next token. The log probability of a
text is then a plain sum over its n-grams, so each shard of the model can compute its partial sum
independently.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    least,
    lit,
    spark_partition_id,
)

from tillwise.llm import corpus
from tillwise.llm.arrays import (
    GOLDEN_RATIO_64,
    list_sums,
    mix64,
    parent_indices,
    run_offsets,
    split_batches,
)
from tillwise.llm.packets import (
    PACKET_SCHEMA,
    scatter,
    deliver,
    gather,
    replicate_rows,
    opened,
    shard_count,
)
from tillwise.llm.words import tokens
from tillwise.sources.scratch import drop_materialized, materialize

# The most frequent (head) n-grams are broadcast to every task to avoid shard skew.
HEAD_NGRAMS = 1 << 19
NGRAMS_PER_SHARD = 250_000
TEXT_BYTES_PER_TASK = 32 << 20
# Maximum size of the single-hash Bloom filter that drops most unseen n-grams before the shuffle.
MAX_FILTER_BITS = 1 << 26
# Discounts for adjusted counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Weights are fixed-point multiples of this unit, so their sums do not depend on summation order.
_WEIGHT_UNIT = 2.0**-30
_SLICE_BYTES = 2 << 20
_EMPTY_CONTEXT = 0
_WEIGHTS, _SHORTER_NGRAMS, _LONGEST_NGRAMS, _SUBTOTALS = range(4)
_SUMS_SCHEMA = "doc_id long, n_tokens long, n_seen long, weight long"


@dataclass(frozen=True)
class KneserNeyModel:
    """A materialized table of ``key``, training ``count`` and ``weight``, and the log10 probability of an unknown word."""

    ngrams: DataFrame
    order: int
    unknown: float


def _ngram_keys(words: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield, for each length, the key of the n-gram ending at each token, even if it crosses a document boundary."""
    keys = words
    for length in range(order):
        keys = mix64(np.roll(keys, 1) * GOLDEN_RATIO_64 + words) if length else keys
        yield keys.view(np.int64)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        words, offsets = tokens(batch["text"])
        position_in_doc = np.arange(len(words)) - offsets[parent_indices(offsets)]
        lower_order_keys = np.full(len(words), _EMPTY_CONTEXT)
        for n, keys in enumerate(_ngram_keys(words, order), 1):
            valid_positions = np.flatnonzero(position_in_doc >= n - 2)
            distinct_keys, first_indices, counts = np.unique(
                keys[valid_positions], return_index=True, return_counts=True
            )
            end_positions = valid_positions[first_indices]
            yield pa.record_batch(
                {
                    "n": np.full(len(end_positions), n, np.int32),
                    "key": distinct_keys,
                    "context": lower_order_keys[end_positions - 1],
                    "suffix": lower_order_keys[end_positions],
                    "count": counts,
                }
            )
            lower_order_keys = keys


def _compute_adjusted_counts(docs: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's adjusted count, the number of distinct words that precede it.

    Highest-order n-grams and those that start a text have no predecessors, so they keep their raw count.
    """
    batch_counts = docs.mapInArrow(
        partial(_count_ngrams, order=order),
        "n int, key long, context long, suffix long, count long",
    )
    counts = materialize(
        batch_counts.groupBy("n", "key", "context", "suffix").agg(
            expr("sum(count) AS count")
        ),
        "ngrams",
    )
    continuation_counts = counts.groupBy(col("suffix").alias("key")).agg(
        expr("count(*) AS adjusted")
    )
    adjusted = counts.join(continuation_counts, "key", "left").withColumn(
        "adjusted", coalesce("adjusted", "count")
    )
    adjusted = materialize(adjusted, "adjusted-counts")
    drop_materialized(counts)
    return adjusted


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for adjusted counts of 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * ratio * n2 / n1,
        2 - 3 * ratio * n3 / n2,
        3 - 4 * ratio * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _discount_column(counts: DataFrame, order: int) -> Column:
    histogram = (
        counts.filter("adjusted <= 4").groupBy("n", "adjusted").count().collect()
    )
    count_of_counts = Counter(
        {(n, adjusted): num_ngrams for n, adjusted, num_ngrams in histogram}
    )
    discounts = [
        estimate_discounts(*(count_of_counts[n, count] for count in range(1, 5)))
        for n in range(1, order + 1)
    ]
    return lit([discount for row in discounts for discount in row])[
        expr("int(3 * n + least(adjusted, 3) - 4)")
    ]


def train(trusted: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train the model on all of ``trusted``. Tokens are lower-cased words plus one end marker per text.

    Null text is treated as empty, and duplicate ids count once. With no documents, every token has probability 1.
    """
    counts = _compute_adjusted_counts(
        corpus.select_texts(trusted).select("text"), order
    )
    discounted = counts.withColumn("discount", _discount_column(counts, order))
    agg_exprs = [
        "sum(adjusted) AS total",
        "sum(discount) / sum(adjusted) AS backoff",
        "count(*) AS followers",
    ]
    contexts = materialize(
        discounted.groupBy("context").agg(*map(expr, agg_exprs)), "contexts"
    )
    root = contexts.filter(f"context = {_EMPTY_CONTEXT}").first()
    uniform_prob = 1 / (root.followers + 1) if root else 1.0

    levels = []
    for n in range(1, order + 1):
        level = discounted.filter(f"n = {n}")
        if levels:
            level = level.join(contexts, "context").join(
                levels[-1].selectExpr("key AS suffix", "p AS lower"), "suffix"
            )
        else:
            level = level.join(
                broadcast(contexts.filter(f"context = {_EMPTY_CONTEXT}")), "context"
            )
            level = level.withColumn("lower", lit(uniform_prob))
        level = level.withColumn(
            "p", expr("(adjusted - discount) / total + backoff * lower")
        )
        levels.append(
            materialize(
                level.selectExpr(
                    "key", "count", "p", "log10(p / backoff / lower) AS gain"
                ),
                "level",
            )
        )

    backoff_terms = contexts.filter(f"context != {_EMPTY_CONTEXT}").selectExpr(
        "context", "0", "log10(backoff)"
    )
    terms = reduce(
        DataFrame.union, [*[level.drop("p") for level in levels], backoff_terms]
    )
    ngrams = terms.groupBy("key").agg(
        expr("sum(count) AS count"),
        expr(f"bigint(rint(sum(gain) / {_WEIGHT_UNIT!r}D)) AS weight"),
    )
    model = KneserNeyModel(
        materialize(ngrams, "kneser-ney"),
        order,
        math.log10(root.backoff * uniform_prob) if root else 0.0,
    )
    drop_materialized(counts, contexts, *levels)
    return model


def _broadcast_lookup_tables(model: KneserNeyModel, size: int) -> Broadcast:
    """Broadcast the head n-gram table and a Bloom filter over all keys. Each is at most 8 MiB for any model size."""
    # Derive the count cutoff for the head from a histogram to avoid sorting the n-grams.
    histogram = model.ngrams.groupBy(least("count", lit(HEAD_NGRAMS))).count().collect()
    counts, num_ngrams = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 2).T
    )
    cutoff = int(counts[np.cumsum(num_ngrams) > HEAD_NGRAMS].max(initial=0))
    head = (
        model.ngrams.filter(f"least(count, {HEAD_NGRAMS}) > {cutoff}")
        .select("key", "weight")
        .toArrow()
    )

    bloom_filter = np.zeros(
        min(1 << size.bit_length(), MAX_FILTER_BITS // 64), np.int64
    )
    word_index = expr(f"shiftright(key, 6) & {len(bloom_filter) - 1} AS word")
    bitmasks = (
        model.ngrams.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, int(key & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    tables = head["key"].to_numpy(), head["weight"].to_numpy(), bloom_filter
    return model.ngrams.sparkSession.sparkContext.broadcast(tables)


def _scatter_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, tables: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    """Sum each document's head n-gram weights locally, and route the remaining n-grams to their shards."""
    head_keys, head_weights, bloom_filter = tables.value
    head_index = pd.Index(head_keys)
    head_weights = np.append(head_weights, 0)
    for batch in split_batches(batches, _SLICE_BYTES):
        words, offsets = tokens(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        rows = parent_indices(offsets)
        position_in_doc = np.arange(len(words)) - offsets[rows]
        subtotals = np.zeros(len(doc_ids), np.int64)
        for n, keys in enumerate(_ngram_keys(words, order), 1):
            candidates = np.flatnonzero(
                (
                    bloom_filter[keys >> 6 & len(bloom_filter) - 1] >> (keys & 63) & 1
                    == 1
                )
                & (position_in_doc >= n - 2)
            )
            slots = head_index.get_indexer(keys[candidates])
            candidate_offsets = np.searchsorted(candidates, offsets)
            subtotals += list_sums(head_weights[slots], candidate_offsets)
            tail = candidates[slots < 0]
            kind = _LONGEST_NGRAMS if n == order else _SHORTER_NGRAMS
            yield scatter(
                keys[tail] % shards, shards, doc_ids[rows[tail]], keys[tail], kind=kind
            )
        n_seen = list_sums(slots >= 0, candidate_offsets)
        yield scatter(
            mix64(doc_ids) % shards,
            shards,
            doc_ids,
            np.diff(offsets),
            n_seen,
            subtotals,
            kind=_SUBTOTALS,
        )


def _scatter_weights(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        yield scatter(
            keys % shards, shards, keys, batch["weight"].to_numpy(), kind=_WEIGHTS
        )


def _join_shard(packets: pa.Table) -> pa.Table:
    keys, weights = gather(packets, 2, _WEIGHTS)
    key_index = pd.Index(keys)
    weights = np.append(weights, 0)
    partial_sums = [gather(packets, 4, _SUBTOTALS)]
    for kind in (_SHORTER_NGRAMS, _LONGEST_NGRAMS):
        for doc_ids, lookup_keys in opened(packets, kind):
            offsets = run_offsets(doc_ids)
            slots = key_index.get_indexer(lookup_keys)
            n_seen = list_sums((slots >= 0) & (kind == _LONGEST_NGRAMS), offsets)
            partial_sums.append(
                [
                    doc_ids[offsets[:-1]],
                    np.zeros_like(n_seen),
                    n_seen,
                    list_sums(weights[slots], offsets),
                ]
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*partial_sums, strict=True)],
        _SUMS_SCHEMA.split()[::2],
    )


def perplexity(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Compute each document's ``n_tokens``, ``log_probability`` (base 10) and ``perplexity``.

    ``n_seen`` counts the document's highest-order n-grams that occur in the training text.

    The join is partitioned by model shard and by *lane*, a subset of the documents with its own replica of
    the model. This bounds the work per task regardless of either side's size or of n-gram skew.

    A null or empty text is scored as the end marker alone. Rows without an id are dropped, and
    duplicate ids count once.
    """
    docs = corpus.select_texts(docs)
    model_size = model.ngrams.count()
    shards = shard_count(model_size, NGRAMS_PER_SHARD)
    num_replicas = shard_count(
        corpus.total_text_bytes(docs), shards * TEXT_BYTES_PER_TASK
    )
    scatter_ngrams = partial(
        _scatter_ngrams,
        order=model.order,
        tables=_broadcast_lookup_tables(model, model_size),
        shards=shards,
    )
    lookups = deliver(
        docs.mapInArrow(scatter_ngrams, PACKET_SCHEMA), shards
    ).withColumn("lane", spark_partition_id() % num_replicas)
    weights = model.ngrams.select("key", "weight").mapInArrow(
        partial(_scatter_weights, shards=shards), PACKET_SCHEMA
    )
    grouped = lookups.union(
        replicate_rows(deliver(weights, shards), num_replicas)
    ).groupBy("target", "lane")
    partial_sums = grouped.applyInArrow(_join_shard, _SUMS_SCHEMA)
    return (
        partial_sums.groupBy("doc_id")
        .agg(
            expr("sum(n_tokens) AS n_tokens"),
            expr("sum(n_seen) AS n_seen"),
            expr(
                f"sum(weight) * {_WEIGHT_UNIT!r}D + sum(n_tokens) * {model.unknown!r}D AS log_probability"
            ),
        )
        .withColumn("perplexity", expr("pow(10, -log_probability / n_tokens)"))
    )
