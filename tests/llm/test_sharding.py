"""Tests that shards are balanced, contiguous ranges of the Hilbert curve and enable data skipping."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, edge_case_texts, table
from tests.support.compare import collect_rows
from tillwise.functions.literals import create_literal_df
from tillwise.llm import sharding


@pytest.mark.parametrize("law", ["rows", "bytes"])
def test_shards_are_balanced_and_contiguous_when_most_documents_tie(spark, law):
    texts = {
        doc_id: "é" * (9_000 if doc_id % 3 else doc_id) for doc_id in range(100)
    } | edge_case_texts()
    assignments_df = sharding.assign_shards(
        table(spark, texts), ["lang", "source", "n_chars"], shards=8, law=law
    )
    assignments_pdf = pd.DataFrame(collect_rows(assignments_df)).sort_values(
        ["curve_index", "doc_id"]
    )

    doc_sizes = {
        doc_id: len((text or "").encode()) + 1 for doc_id, text in texts.items()
    }
    assert (
        len(assignments_pdf) == len(texts)
        and assignments_pdf.set_index("doc_id")["size"].to_dict() == doc_sizes
    )
    assert (
        assignments_pdf.shard.is_monotonic_increasing
        and assignments_pdf.shard.nunique() == 8
    )
    assert (assignments_pdf.slot == assignments_pdf.groupby("shard").cumcount()).all()
    sizes_by_shard = assignments_pdf.groupby("shard")["size"]
    if law == "rows":
        assert sizes_by_shard.count().max() - sizes_by_shard.count().min() <= 1
    else:
        assert (sizes_by_shard.sum() - sizes_by_shard.sum().mean()).abs().max() <= max(
            doc_sizes.values()
        )


def test_filter_on_either_clustering_column_skips_most_shards(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (doc_id, "", None, f"site{rng.randrange(100):02}", rng.randrange(1000) ** 2)
        for doc_id in range(2000)
    ]
    docs_df = create_literal_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'clash' AS shard"
    )
    sharding.write_shards(
        docs_df,
        sharding.assign_shards(docs_df, ["source", "n_chars"], shards=16),
        str(tmp_path / "out"),
    )
    written_pdf = pd.DataFrame(collect_rows(spark.read.parquet(str(tmp_path / "out"))))
    assert sorted(written_pdf.doc_id) == list(range(2000))
    for column, value in (("source", "site12"), ("n_chars", 880**2)):
        by_shard = written_pdf.groupby("shard")[column]
        assert ((by_shard.min() <= value) & (value <= by_shard.max())).sum() <= 6
