"""Exact deduplication against a historical corpus, indexed by a minimal perfect hash.

Texts are equal if they are identical after ASCII lower-casing. The index has one row per shard of the
history's distinct SHA-256 digests: a perfect hash function, and for each slot the full digest and the
canonical document id. A lookup compares the slot's digest byte for byte, since a perfect hash can also
map unknown keys to a slot. Texts missing from the history are deduplicated among themselves. Finally,
every duplicate is compared with its canonical text, so a hash collision cannot cause a false match.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from tillwise.llm import corpus
from tillwise.llm.arrays import get_string_buffers, sha256_per_list
from tillwise.llm.packets import replicate_rows, shard_count
from tillwise.llm.perfect_hash import PerfectHash
from tillwise.operators.joins import salted_join
from tillwise.sources.scratch import drop_materialized, materialize

DIGESTS_PER_SHARD = 250_000

INDEX_SCHEMA = "shard int, shards int, bits binary, level_sizes array<long>, digests binary, winners array<long>"

_DIGEST_GROUPS_SCHEMA = (
    "digest binary, keep_id long, group_size long, in_history boolean"
)
_ASCII_LOWER_TEMPLATE = f"translate({{}}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _digest(texts: pa.Array) -> pa.Array:
    return sha256_per_list(*get_string_buffers(pc.ascii_lower(texts)))


def _digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", arrow_udf(_digest, "binary")("text").alias("digest"))


def _group_by_digest(digests: DataFrame) -> DataFrame:
    groups = digests.groupBy("digest").agg(
        expr("max(doc_id) AS keep_id"), expr("count(*) AS group_size")
    )
    return materialize(groups, "distinct-digests")


def _shard_id(shards: int) -> Column:
    return expr(f"int(pmod(xxhash64(digest), {shards}))")


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    return (
        get_string_buffers(digests.combine_chunks())[0].view(np.uint64).reshape(-1, 4)
    )


def _build_index_shard(classes: pa.Table) -> pa.Table:
    keys = _digests_to_uint64(classes["digest"])
    perfect_hash = PerfectHash.of(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "shard": classes["shard"][:1],
            "shards": classes["shards"][:1],
            "bits": [perfect_hash.bits.tobytes()],
            "level_sizes": [perfect_hash.level_sizes],
            "digests": [keys[slot_order].tobytes()],
            "winners": [classes["keep_id"].to_numpy()[slot_order]],
        }
    )


def build_index(history: DataFrame) -> DataFrame:
    """Build a persistable index of the distinct texts in ``history``. The largest id of each text is canonical."""
    groups = _group_by_digest(_digests(corpus.select_texts(history)))
    shards = shard_count(groups.count(), DIGESTS_PER_SHARD)
    sharded = groups.select(
        _shard_id(shards).alias("shard"),
        lit(shards).alias("shards"),
        "digest",
        "keep_id",
    )
    index = materialize(
        sharded.groupBy("shard").applyInArrow(_build_index_shard, INDEX_SCHEMA),
        "digest-index",
    )
    drop_materialized(groups)
    return index


def _look_up_shard(classes: pa.Table, index: pa.Table) -> pa.Table:
    keep_ids = classes["keep_id"].to_numpy()
    in_history = np.zeros(classes.num_rows, bool)
    if index.num_rows and classes.num_rows:
        keys = _digests_to_uint64(classes["digest"])
        perfect_hash = PerfectHash(
            np.frombuffer(index["bits"][0].as_py(), np.uint64),
            index["level_sizes"][0].as_py(),
        )
        slots = perfect_hash.slots(keys)
        in_history = (slots >= 0) & (
            _digests_to_uint64(index["digests"])[slots] == keys
        ).all(axis=1)
        keep_ids = np.where(
            in_history, index["winners"][0].values.to_numpy()[slots], keep_ids
        )
    return pa.table(
        {
            "digest": classes["digest"],
            "keep_id": keep_ids,
            "group_size": classes["group_size"],
            "in_history": in_history,
        }
    )


def _look_up_digests(classes: DataFrame, index: DataFrame) -> DataFrame:
    """Look up each distinct digest in the index, replicating its shards if the batch is far larger than the history."""
    shards = index.groupBy().max("shards").first()[0] or 1
    num_replicas = shard_count(classes.count(), shards * DIGESTS_PER_SHARD)
    probes = classes.withColumns(
        {
            "shard": _shard_id(shards),
            "lane": expr(f"pmod(hash(digest), {num_replicas})"),
        }
    )
    replicas = replicate_rows(index, num_replicas)
    return (
        probes.groupBy("shard", "lane")
        .cogroup(replicas.groupBy("shard", "lane"))
        .applyInArrow(_look_up_shard, _DIGEST_GROUPS_SCHEMA)
    )


def _find_hash_collisions(
    assignments: DataFrame, docs: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the ``doc_id`` and ``text`` of documents that match their canonical document by digest but not by text."""
    duplicates = assignments.filter("doc_id != keep_id").select("doc_id", "digest")
    canonical = assignments.filter("doc_id != keep_id").selectExpr(
        "keep_id AS doc_id", "digest", "in_history"
    )
    canonical = materialize(canonical.distinct(), "winners")
    existing = canonical.filter("in_history")
    new = canonical.filter("NOT in_history")
    canonical_docs = (
        corpus.only(history, existing)
        .join(existing, "doc_id")
        .union(corpus.only(docs, new).join(new, "doc_id"))
    )
    duplicate_docs = materialize(
        corpus.only(docs, duplicates).join(duplicates, "doc_id"), "repeats"
    )
    pairs = salted_join(
        duplicate_docs,
        canonical_docs.selectExpr("digest", "text AS kept_text"),
        "digest",
    )
    text_differs = f"text != kept_text AND {_ASCII_LOWER_TEMPLATE.format('text')} != {_ASCII_LOWER_TEMPLATE.format('kept_text')}"
    collisions = materialize(
        pairs.filter(text_differs).select("doc_id", "text"), "false-repeats"
    )
    drop_materialized(canonical, duplicate_docs)
    return collisions


def _resolve_hash_collisions(
    assignments: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Regroup colliding documents by their lower-cased text and recompute the group sizes."""
    texts = collisions.selectExpr(
        "doc_id", f"{_ASCII_LOWER_TEMPLATE.format('text')} AS text"
    )
    corrections = texts.join(
        texts.groupBy("text").agg(expr("max(doc_id) AS true_id")), "text"
    ).drop("text")
    corrected = assignments.join(corrections, "doc_id", "left").selectExpr(
        "doc_id",
        "digest",
        "coalesce(true_id, keep_id) AS keep_id",
        "in_history AND true_id IS NULL AS in_history",
    )
    return corrected.join(
        corrected.groupBy("keep_id").agg(expr("count(*) AS group_size")), "keep_id"
    )


def find_duplicates(
    docs: DataFrame, history: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Return each document's canonical id (``keep_id``), its ``group_size`` in ``docs`` and whether it is ``kept``.

    A text that is ``in_history`` maps to the history's canonical id. Otherwise, the largest id is kept.
    ``docs`` may include the history. Pass a saved ``index`` of the history to avoid rebuilding it.

    Null text is treated as empty. Rows without an id are dropped, and duplicate ids count once.
    Either table may be empty.
    """
    index = build_index(history) if index is None else index
    docs = corpus.select_texts(docs)
    digests = materialize(_digests(docs), "digests")
    groups = _group_by_digest(digests)
    assignments = materialize(
        salted_join(digests, _look_up_digests(groups, index), "digest"), "verdicts"
    )
    drop_materialized(digests, groups)
    collisions = _find_hash_collisions(assignments, docs, corpus.select_texts(history))
    if not collisions.isEmpty():
        assignments = _resolve_hash_collisions(assignments, collisions)
    return assignments.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
        "in_history",
    )


def find_duplicates_within(docs: DataFrame) -> DataFrame:
    """Run ``find_duplicates`` on a corpus with no history, keeping the largest id of each text.

    Larger ids take precedence, so the upper half of the ids serves as the history.
    """
    median_id = docs.selectExpr("coalesce(percentile_approx(doc_id, 0.5), 0)").first()[
        0
    ]
    return find_duplicates(docs, history=docs.filter(col("doc_id") >= median_id))
