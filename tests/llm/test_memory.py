"""Test that a task's peak memory stays bounded regardless of input size."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import replace_random_words, generate_text, table
from tests.llm.test_queries import write_corpus
from tillwise import sizing
from tillwise.llm import bpe, corpus, exact_dedup
from tillwise.llm.queries import get_word_tokenizer_path

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_limits_arrow_batch_size(spark, tmp_path, monkeypatch, stage):
    # Twelve synthetic 1 MB texts in a single file.
    docs = table(
        spark, {doc_id: f"{doc_id:x<999} " for doc_id in range(12)}, untidy=False
    )
    docs = docs.selectExpr("doc_id", "repeat(text, 1000) AS text", "lang").coalesce(1)
    corpus_dir = write_corpus(tmp_path, docs, [(0, 1)], [(1, generate_text(1, 40))])
    total_bytes = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(docs).mapInArrow
    original_digest = exact_dedup._digest

    def record_batch_size(batch):
        total_bytes.add(batch.nbytes)
        oversized_batches.add(batch.nbytes > 8_000_000)
        return batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", instrumented_map_in_arrow)
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda texts: original_digest(record_batch_size(texts))
    )
    assert (
        stage(spark, corpus.read(spark, corpus_dir, "documents"), corpus_dir).count()
        == 12
    )
    assert total_bytes.value >= 12_000_000
    assert oversized_batches.value == 0


@pytest.mark.parametrize(
    ("own", "within"), [(None, 6_000_000), ("1g", 6_000_000), ("16k", 16_384)]
)
def test_batch_limit_respects_stricter_setting_and_restores_config(spark, own, within):
    session = spark.newSession()
    if own:
        session.conf.set(MAX_BATCH_BYTES_KEY, own)
    with sizing.limit_arrow_batch_bytes(session):
        assert session.conf.get(MAX_BATCH_BYTES_KEY) == str(within)
    assert session.conf.get(MAX_BATCH_BYTES_KEY, None) == own


def test_encoding_peak_memory_does_not_scale_with_batch_size(spark, monkeypatch):
    docs = table(spark, {})
    text = generate_text(0, 1_000)
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, func, schema: func)
    encode_batches = bpe.encode(docs, get_word_tokenizer_path())
    peak_bytes = []
    for num_rows in (100, 3_000):
        batch = pa.record_batch({"doc_id": range(num_rows), "text": [text] * num_rows})
        tracemalloc.start()
        try:
            assert (
                sum(output_batch.num_rows for output_batch in encode_batches([batch]))
                == num_rows
            )
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert peak_bytes[1] < 1.2 * peak_bytes[0]


def test_token_ids_stay_correct_across_cache_evictions(monkeypatch):
    monkeypatch.setattr(bpe, "_KNOWN_BYTES", 3_000)
    ref_tokenizer = Tokenizer.from_file(get_word_tokenizer_path())
    codec = bpe.Codec(bpe.read_tokenizer(get_word_tokenizer_path()))
    batches = [
        [
            replace_random_words(generate_text(seed, 60), seed, 20),
            "",
            "é 漢 <|endoftext|>",
        ]
        for seed in range(40)
    ]
    for texts in [[], *batches, batches[-1], [""], []]:
        actual = [
            ids
            for output_batch in codec.encode(pa.array(texts, pa.string()))
            for ids in output_batch.to_pylist()
        ]
        assert actual == [
            ref_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert codec._known.nbytes < 4_000
