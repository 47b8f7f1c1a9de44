"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes its input tables in full."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwise.llm import (
    bpe,
    corpus,
    credentials,
    decontamination,
    exact_dedup,
    jaccard,
    kneser_ney,
    lm_scoring,
    quality,
    repeats,
    sharding,
)

HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 10 = 0"


def get_word_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the standard vocabulary in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read(spark, data_dir, "documents")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring ASCII case."""
    return exact_dedup.find_duplicates_within(_read_documents(spark, data_dir)).drop(
        "in_history"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it passes its language's threshold."""
    docs = _read_documents(spark, data_dir)
    trusted_docs = quality.sample_trusted_documents(
        docs, corpus.read(spark, data_dir, "labels")
    )
    return quality.classify(docs, kneser_ney.train(trusted_docs))


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards with equal row counts, clustered by language, source and length."""
    docs = _read_documents(spark, data_dir)
    assignments = sharding.assign_shards(
        docs, ["lang", "source", "n_chars"], shards=8, law="rows"
    )
    checksums = corpus.select_texts(docs).selectExpr(
        "doc_id", "crc32(binary(text)) AS text_crc32"
    )
    return assignments.join(checksums, "doc_id").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking pairs at 85% Jaccard similarity of four-word shingles."""
    return jaccard.near_duplicate_groups(
        _read_documents(spark, data_dir), width=4, percent=85
    ).drop("class_id")


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of strong findings, a digest of their spans, and the spans of all findings."""

    def format_spans_sql(findings_sql: str) -> str:
        return f"array_join(transform({findings_sql}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    count_exprs = [
        f"bigint(size(filter(findings, found -> found.kind = '{kind}'))) AS n_{kind}"
        for kind in ("assign", "access", "hex")
    ]
    return credentials.find_credentials(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans_sql('filter(findings, found -> found.strong)')}, 256) AS base_sha256",
        f"{format_spans_sql('findings')} AS spans",
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with checksums of its token ids and of the decoded text."""
    return bpe.encode_with_checksums(
        _read_documents(spark, data_dir), get_word_tokenizer_path()
    ).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is removed as repeats of at least 400 bytes, with a digest of the remainder.

    ``n_passages`` and ``n_passage_bytes`` count repeated passages of over 50 words, whether or not they are removed.
    """
    docs = _read_documents(spark, data_dir)
    removal_stats = repeats.remove_repeated_substrings(docs, min_length=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    passage_stats = (
        repeats.find_repeated_passages(docs, min_words=51)
        .groupBy("doc_id")
        .agg(
            expr("count(*) AS n_passages"), expr("sum(end - start) AS n_passage_bytes")
        )
    )
    return removal_stats.join(
        passage_stats.hint("shuffle_hash"), "doc_id", "left"
    ).fillna(0, ["n_passages", "n_passage_bytes"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per document and benchmark item where the document contains at least 80% of the item's five-word shingles."""
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), corpus.read(spark, data_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus, and under its unigrams."""
    docs = _read_documents(spark, data_dir)
    model = lm_scoring.train(docs.filter(~expr(HOLDOUT_PREDICATE)))
    return lm_scoring.score(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
    )
