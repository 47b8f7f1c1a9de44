"""Exact substring deduplication: remove long repeated byte strings and find repeated word sequences.

A whole corpus is too large to index in one task, so it is partitioned so that equal strings are colocated.
Each *window* of the minimum length has an *anchor* (minimizer): the smallest hash among its shorter
substrings. Equal windows have equal anchors, and adjacent windows usually share one, so a text splits
into a few overlapping *segments* with one anchor each.

Identical segments are deduplicated before any text is shuffled. The distinct segments of an anchor then go
to one task, where ``burrows_wheeler`` finds their shared windows. A skewed anchor, such as one inside a
common footer, is repartitioned using longer anchors, down to single windows if necessary.

Windows and anchors are measured in a *unit*, bytes or words. Text offsets are always in bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit
from xxhash import xxh3_128_digest

from tillwise.llm import corpus
from tillwise.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    get_string_buffers,
    list_array,
    list_sums,
    mix64,
    split_batches,
    string_array,
)
from tillwise.llm.burrows_wheeler import find_repeat_starts
from tillwise.llm.words import tokenize_with_offsets
from tillwise.operators.joins import salted_join
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import drop_materialized, materialize

MAX_ANCHOR_BYTES = 1 << 20
TRANSFORM_BYTES = 1 << 18
WINDOW_BATCH_SIZE = 1 << 16

_SLICE_BYTES = 4 << 20
_SEGMENTS_SCHEMA = "doc_id long, base long, start long, length long, anchor long, periodic boolean, digest binary"
_CANDIDATES_SCHEMA = "doc_id long, base long, data binary, anchor long, crowded boolean"
_SPANS_SCHEMA = "doc_id long, start long, end long"
_TRIMMED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


class _ByteSequences:
    """A batch of texts represented as byte sequences."""

    def __init__(self, texts: pa.Array) -> None:
        self.symbols, self.bounds = get_string_buffers(texts)

    def places(self, rows: np.ndarray, symbol_indices: np.ndarray) -> np.ndarray:
        """Return each symbol's byte offset within its row. One past a row's last symbol maps to the row's end."""
        return symbol_indices - self.bounds[rows]


class _WordSequences:
    """A batch of texts represented as word sequences. Whitespace belongs to the preceding word."""

    def __init__(self, texts: pa.Array) -> None:
        self._edges = get_string_buffers(texts)[1]
        self.symbols, starts = tokenize_with_offsets(texts)
        self.bounds = np.searchsorted(starts, self._edges)
        self._starts = np.append(starts, self._edges[-1])

    def places(self, rows: np.ndarray, symbol_indices: np.ndarray) -> np.ndarray:
        """Return each symbol's byte offset within its row. One past a row's last symbol maps to the row's end."""
        return (
            np.minimum(self._starts[symbol_indices], self._edges[rows + 1])
            - self._edges[rows]
        )


_SequenceType = type[_ByteSequences] | type[_WordSequences]


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * GOLDEN_RATIO_64
    combined ^= combined >> 29
    combined += right
    return combined


def _find_segments(
    data: np.ndarray, min_length: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, length and anchor, and whether it may contain an internal repeat.

    Anchors are ``slack`` symbols shorter than windows. Two windows in one segment can be equal only if
    the anchor leaves the sliding window at some point and is replaced by another occurrence of itself.
    """
    hashes = mix64(
        _sliding_window_reduce(
            data.astype(np.uint64), min_length - slack, _combine_hashes
        )
    )
    anchors = _sliding_window_reduce(hashes, slack + 1, np.minimum)
    is_segment_start = run_start_mask(anchors) if slack else np.ones(len(anchors), bool)
    anchor_recurs = ~is_segment_start
    anchor_recurs[1:] &= hashes[: len(anchors) - 1] == anchors[1:]
    starts = np.flatnonzero(is_segment_start)
    lengths = np.diff(starts, append=len(anchors)) + min_length - 1
    return (
        starts,
        lengths,
        anchors[starts].view(np.int64),
        np.logical_or.reduceat(anchor_recurs, starts),
    )


def _segment_batches(
    batches: Iterable[pa.RecordBatch], unit: _SequenceType, min_length: int, slack: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(
        batches, min(_SLICE_BYTES, WINDOW_BATCH_SIZE * (slack + 1)), "data"
    ):
        sequences = unit(batch["data"])
        data = sequences.symbols
        offsets = sequences.bounds
        chunk_segments = []
        for row_start, row_end in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            for chunk_start in range(
                row_start, row_end - min_length + 1, WINDOW_BATCH_SIZE
            ):
                chunk = data[
                    chunk_start : min(
                        chunk_start + WINDOW_BATCH_SIZE + min_length - 1, row_end
                    )
                ]
                starts, *other_fields = _find_segments(chunk, min_length, slack)
                chunk_segments.append((starts + chunk_start, *other_fields))
        if not chunk_segments:
            continue
        starts, lengths, anchors, periodic = map(
            np.concatenate, zip(*chunk_segments, strict=True)
        )
        rows, view = np.searchsorted(offsets, starts, "right") - 1, memoryview(data)
        spans = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
        byte_starts = sequences.places(rows, starts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "base": batch["base"].take(rows),
                "start": byte_starts,
                "length": sequences.places(rows, starts + lengths) - byte_starts,
                "anchor": anchors,
                "periodic": periodic,
                "digest": [xxh3_128_digest(view[start:end]) for start, end in spans],
            }
        )


def _extract_segment_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, WINDOW_BATCH_SIZE, "data"):
        data, offsets = get_string_buffers(batch["data"])
        rows = np.repeat(np.arange(batch.num_rows), batch["wanted"].value_lengths())
        starts, lengths, anchors, is_skewed = batch["wanted"].flatten().flatten()
        byte_ranges = zip(
            (offsets[rows] + starts.to_numpy()).tolist(),
            lengths.to_pylist(),
            strict=True,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "base": batch["base"].to_numpy()[rows] + starts.to_numpy(),
                "data": [
                    data[start : start + length].tobytes()
                    for start, length in byte_ranges
                ],
                "anchor": anchors,
                "crowded": is_skewed,
            }
        )


def _get_candidate_segments(
    fragments: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    """Return the bytes of the distinct segments that need comparing, with skewed anchors flagged as ``crowded``."""
    unresolved_anchors = (
        distinct_segments.groupBy("anchor")
        .agg(
            expr(
                "min(copies) = 1 AND (count(*) > 1 OR bool_or(periodic)) AS undecided"
            ),
            expr(f"sum(length + 1) > {MAX_ANCHOR_BYTES} AS crowded"),
        )
        .filter("undecided")
    )
    candidate_ranges = (
        salted_join(
            distinct_segments.select("anchor", "doc_id", "base", "start", "length"),
            unresolved_anchors,
            "anchor",
        )
        .groupBy("doc_id", "base")
        .agg(expr("collect_list(struct(start, length, anchor, crowded)) AS wanted"))
    )
    return fragments.join(
        candidate_ranges.hint("shuffle_hash"), ["doc_id", "base"]
    ).mapInArrow(_extract_segment_bytes, _CANDIDATES_SCHEMA)


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Offsets must be batch-wide and sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = run_start_mask(rows)
    is_new_span[1:] |= starts[1:] > running_max_end[:-1]
    return (
        rows[is_new_span],
        starts[is_new_span],
        running_max_end[np.roll(is_new_span, -1)],
    )


def _find_shared_spans(
    segments: list[dict], unit: _SequenceType, min_length: int
) -> pa.RecordBatch:
    batch = pa.RecordBatch.from_pylist(segments)
    sequences = unit(batch["data"])
    starts = find_repeat_starts(sequences.symbols, sequences.bounds, min_length)
    rows, *endpoints = _merge_spans(
        np.searchsorted(sequences.bounds, starts, "right") - 1,
        starts,
        starts + min_length,
    )
    starts, ends = (
        batch["base"].to_numpy()[rows] + sequences.places(rows, endpoint)
        for endpoint in endpoints
    )
    return pa.record_batch(
        {"doc_id": batch["doc_id"].take(rows), "start": starts, "end": ends}
    )


def _compare_segments(
    batches: Iterable[pa.RecordBatch], unit: _SequenceType, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield shared spans, buffering segments so that no anchor is split across Burrows-Wheeler transforms."""
    buffer, buffered_bytes = [], 0
    for _, segments in groupby(
        (row for batch in batches for row in batch.to_pylist()),
        lambda row: row["anchor"],
    ):
        for segment in segments:
            buffer.append(segment)
            buffered_bytes += len(segment["data"]) + 1
        if buffered_bytes >= TRANSFORM_BYTES:
            yield _find_shared_spans(buffer, unit, min_length)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _find_shared_spans(buffer, unit, min_length)


def _run_search_pass(
    fragments: DataFrame, unit: _SequenceType, min_length: int, slack: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize the repeated spans found with one anchor length, and the fragments deferred to a longer one."""
    segmenter = partial(_segment_batches, unit=unit, min_length=min_length, slack=slack)
    segments = materialize(
        fragments.mapInArrow(segmenter, _SEGMENTS_SCHEMA), "segments"
    )
    distinct_segments = materialize(
        segments.groupBy("anchor", "digest")
        .agg(
            expr("count(*) AS copies"),
            expr("min(struct(doc_id, base, start, length, periodic)) AS one"),
        )
        .selectExpr(
            "anchor", "if(copies > 1, digest, NULL) AS digest", "copies", "one.*"
        ),
        "variants",
    )
    candidates = materialize(
        _get_candidate_segments(fragments, distinct_segments), "contested"
    )
    is_deferred = col("crowded") & lit(slack > 0)
    shared_spans = (
        candidates.filter(~is_deferred)
        .repartition(get_shuffle_partitions(fragments.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_compare_segments, unit=unit, min_length=min_length), _SPANS_SCHEMA
        )
    )
    duplicates = salted_join(
        segments.drop("anchor", "periodic"),
        distinct_segments.filter("copies > 1").select("digest"),
        "digest",
    )
    spans = materialize(
        shared_spans.union(
            duplicates.selectExpr("doc_id", "base + start", "base + start + length")
        ),
        "spans",
    )
    deferred_fragments = materialize(
        candidates.filter(is_deferred).select(fragments.columns), "crowded-segments"
    )
    drop_materialized(segments, distinct_segments, candidates, fragments)
    return spans, deferred_fragments


def _find_repeated_spans(
    docs: DataFrame, unit: _SequenceType, min_length: int
) -> DataFrame:
    """Return possibly overlapping byte spans whose union covers exactly the repeated windows."""
    fragments = docs.selectExpr("doc_id", "0L AS base", "binary(text) AS data").filter(
        f"length(data) >= {min_length}"
    )
    span_dfs, slack = [], min_length * 3 // 4
    while not span_dfs or not fragments.isEmpty():
        spans, fragments = _run_search_pass(fragments, unit, min_length, slack)
        span_dfs.append(spans)
        slack //= 8
    drop_materialized(fragments)
    return reduce(DataFrame.union, span_dfs)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        data, offsets = get_string_buffers(batch["text"])
        rows = np.repeat(
            np.arange(batch.num_rows), batch["spans"].value_lengths().fill_null(0)
        )
        starts, ends = (
            endpoint.to_numpy() + offsets[rows]
            for endpoint in batch["spans"].flatten().flatten()
        )
        rows, starts, ends = _merge_spans(rows, starts, ends)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        span_offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        removed_spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        output_offsets = offsets - lengths_to_offsets(
            list_sums(ends - starts, span_offsets)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": list_array(removed_spans, span_offsets),
                "kept": string_array(data[keep_mask], output_offsets, pa.binary()),
            }
        )


def remove_repeated_substrings(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never
    cross document boundaries. Returns each document's ``n_bytes``, its maximal ``removed`` byte spans in
    order, and the ``kept`` bytes, which are binary because a span may split a multi-byte character.

    Null text is treated as empty, and rows with a null id are dropped. Rows are deduplicated by id, so
    a document never matches its own duplicate row. Segments with the same 128-bit hash are assumed identical.
    """
    if min_length < 1:
        raise ValueError("The minimum length must be positive")
    docs = corpus.select_texts(docs)
    spans = _find_repeated_spans(docs, _ByteSequences, min_length)
    spans_by_doc = spans.groupBy("doc_id").agg(
        expr("sort_array(collect_list(struct(start, end))) AS spans")
    )
    return docs.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _remove_spans, _TRIMMED_SCHEMA
    )


def find_repeated_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Find every sequence of at least ``min_words`` words that occurs more than once in the corpus.

    This detects repeats that a byte threshold misses: sequences of short words, and those that differ in
    whitespace or ASCII case. Returns ``doc_id`` and the ``start`` and ``end`` byte offsets of each maximal
    span of repeated words, including the whitespace after its last word.

    Occurrences and input rows are handled as in ``remove_repeated_substrings``. Words are compared by
    64-bit fingerprints.
    """
    if min_words < 1:
        raise ValueError("The minimum length must be positive")
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _find_repeated_spans(corpus.select_texts(docs), _WordSequences, min_words)
        .withColumn("opens", col("start") > previous_max_end)
        .withColumn("passage", count_if("opens").over(doc_window))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )
