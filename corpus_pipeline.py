"""Corpus pipeline: filter raw documents by quality, deduplicate, decontaminate, then encode as token ids.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
filtering stages return the retained documents with all their columns. They drop rows with a null
``doc_id``, keep one row per ``doc_id``, and treat null text as an empty string.

All stages share the same executors and Python workers, so each one limits its Arrow batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import (
    bpe,
    corpus,
    decontamination,
    exact_dedup,
    jaccard,
    kneser_ney,
    quality,
)
from tillwise.llm.queries import get_word_tokenizer_path
from tillwise.sizing import limit_arrow_batch_bytes
from tillwise.sources.scratch import (
    drop_materialized,
    materialize,
    replace_materialized,
)


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return corpus.without(
        corpus.documents(docs), materialize(rejected_df.select("doc_id"), "rejected")
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with outlying high perplexity for their language, under a model trained on trusted documents."""
    with limit_arrow_batch_bytes(spark):
        model = kneser_ney.train(
            quality.sample_trusted_documents(docs, corpus.read(spark, sf_dir, "labels"))
        )
        return _drop_rejected(docs, quality.classify(docs, model).filter("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case, and keep the largest id in each group."""
    with limit_arrow_batch_bytes(spark):
        return _drop_rejected(
            docs, exact_dedup.find_duplicates_within(docs).filter("NOT kept")
        )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near duplicates (Jaccard >= 80% on five-word shingles)."""
    with limit_arrow_batch_bytes(spark):
        groups_df = jaccard.near_duplicate_groups(docs, width=5, percent=80)
        return _drop_rejected(docs, groups_df.filter("doc_id != component_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    with limit_arrow_batch_bytes(spark):
        return _drop_rejected(
            docs,
            decontamination.find_contamination(
                docs, corpus.read(spark, sf_dir, "benchmark")
            ),
        )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Materialize each document's token ids, with checksums of the ids and of the decoded text."""
    with limit_arrow_batch_bytes(spark):
        return materialize(
            bpe.encode_with_checksums(docs, get_word_tokenizer_path()), "token-ids"
        )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = corpus.read(spark, sf_dir, "documents")
    *filter_stages, (_, encode_stage) = STAGES
    for name, stage in filter_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir), name)
    encoded_df = encode_stage(spark, docs, sf_dir)
    drop_materialized(docs)
    return encoded_df
