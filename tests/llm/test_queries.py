"""Tests for the predefined corpus queries and the corpus pipeline."""

from __future__ import annotations

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import (
    edge_case_texts,
    collect_by_id,
    replace_random_words,
    generate_text,
    table,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillwise.functions.literals import create_literal_df
from tillwise.llm import corpus, queries, sql
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import get_table_path


def write_corpus(folder, docs_df, labels=(), benchmark_items=()):
    tables = {
        "documents": docs_df,
        "labels": create_literal_df(
            docs_df.sparkSession, labels, {"doc_id": "bigint", "quality": "int"}
        ),
        "benchmark": create_literal_df(
            docs_df.sparkSession,
            benchmark_items,
            {"item_id": "bigint", "text": "string"},
        ),
    }
    for name, df in tables.items():
        df.write.parquet(get_table_path(str(folder), name))
    return str(folder)


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.near_duplicates, queries.benchmark_leaks]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(get_table_path(sample_dir, name)).create_view(name)
        result = connection.sql(sql.statement(query.__name__))
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert expected
    assert_same_rows(query(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.hilbert_shards,
        queries.credential_spans,
        queries.repeated_passages,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert not collect_rows(query(spark, write_corpus(tmp_path, table(spark, {}))))


def test_repeated_passage_of_short_words_is_reported_but_not_removed(spark, tmp_path):
    # Synthetic numbered words: 51 of them total well under 400 bytes.
    passage, short_passage = (
        "".join(f"{prefix}{n} " for n in range(size))
        for prefix, size in (("a", 51), ("b", 50))
    )
    texts = {
        1: f"one {passage}two",
        2: f"three {passage}",
        3: f"four {short_passage}five",
        4: short_passage,
        5: generate_text(5, 900),
    }
    actual = collect_by_id(
        queries.repeated_passages(spark, write_corpus(tmp_path, table(spark, texts)))
    )
    assert {
        doc_id: (row["n_removed"], row["n_passages"], row["n_passage_bytes"])
        for doc_id, row in actual.items()
    } == {
        doc_id: (0, 1, len(passage)) if passage in text else (0, 0, 0)
        for doc_id, text in texts.items()
    }


def test_each_stage_drops_its_target_document_and_keeps_clean_documents(
    spark, tmp_path
):
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(100)}
    benchmark_text = generate_text(500, 40)
    # Synthetic bad documents: corrupted text, an exact duplicate, a near-duplicate and benchmark contamination.
    bad_texts = {
        200: "qq$$$ zz### " * 50,
        -100: clean_texts[1],
        202: replace_random_words(clean_texts[2], 0, 1),
        203: f"{generate_text(203, 900)} {benchmark_text}",
    }
    labels = [
        *[(doc_id, 1) for doc_id in range(50)],
        (0, 1),
        (200, 0),
        (None, 1),
        (60, None),
    ]
    folder = write_corpus(
        tmp_path,
        table(spark, clean_texts | bad_texts | edge_case_texts()),
        labels,
        [(1, benchmark_text), (2, None)],
    )

    docs_df = corpus.read(spark, folder, "documents")
    remaining_ids = set(clean_texts | bad_texts)
    for (name, stage), target_id in zip(
        corpus_pipeline.STAGES[:-1], bad_texts, strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, folder), name)
        remaining_ids.remove(target_id)
        assert filtered_df.dtypes == docs_df.dtypes
        assert (
            collect_by_id(filtered_df).keys() - edge_case_texts().keys()
            == remaining_ids
        )
        docs_df = filtered_df
    encoded = collect_by_id(corpus_pipeline.encode_tokens(spark, docs_df, folder))
    assert (
        encoded.keys() == collect_by_id(docs_df).keys()
        and len(encoded[0]["ids"]) == encoded[0]["n_tokens"] >= 200
    )
