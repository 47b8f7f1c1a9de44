"""Vectorized tokenization of text batches into 64-bit word and shingle fingerprints.

A word is a run of characters other than ASCII whitespace, with A to Z lowercased. The collision
probability for two different words or shingles is about 2**-64.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillwise.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    sliding_uint64_view,
    get_string_buffers,
    list_sums,
    mix64,
    chunk_ranges,
    concat_ranges,
)

# Marks the end of a text and serves as the context for its first word.
BOUNDARY_TOKEN = np.uint64(1)

_CACHE_CHUNK_BYTES = 1 << 18
_LONG_WORD_BYTES = 32
_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


def _locate_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return starts, np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in vectorized eight-byte steps, falling back to per-word hashing for the rare long ones."""
    lowercased = data.tobytes().lower() + bytes(8)
    uint64_view = sliding_uint64_view(lowercased)
    hashes = mix64(
        lengths.view(np.uint64) * GOLDEN_RATIO_64
        + (uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                uint64_view[starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxh3_64_intdigest(
            lowercased[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of one or more texts in order, with per-text offsets."""
    data, offsets = get_string_buffers(texts)
    hashes, counts = [], []
    for start_row, end_row in chunk_ranges(offsets, _CACHE_CHUNK_BYTES):
        chunk = data[offsets[start_row] : offsets[end_row]]
        chunk_offsets = offsets[start_row : end_row + 1] - offsets[start_row]
        starts, lengths = _locate_words(chunk, chunk_offsets)
        hashes.append(_hash_words(chunk, starts, lengths))
        counts.append(np.diff(np.searchsorted(starts, chunk_offsets)))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))


def tokenize_with_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of one or more texts in order, with each word's byte offset in the concatenated texts."""
    data, offsets = get_string_buffers(texts)
    hashes, word_starts = [], []
    for start_row, end_row in chunk_ranges(offsets, _CACHE_CHUNK_BYTES):
        chunk = data[offsets[start_row] : offsets[end_row]]
        starts, lengths = _locate_words(
            chunk, offsets[start_row : end_row + 1] - offsets[start_row]
        )
        hashes.append(_hash_words(chunk, starts, lengths))
        word_starts.append(starts + offsets[start_row])
    return np.concatenate(hashes), np.concatenate(word_starts)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes followed by one ``BOUNDARY_TOKEN``, with per-text offsets."""
    hashes, offsets = words(texts)
    return np.insert(hashes, offsets[1:], BOUNDARY_TOKEN), offsets + np.arange(
        len(offsets)
    )


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in order, with per-text offsets.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    hashes, offsets = words(texts)
    lengths = np.diff(offsets)
    padding = np.maximum(width - lengths, 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
    rolling_hashes = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    counts = np.where(lengths > 0, lengths + padding - width + 1, 0)
    return mix64(
        rolling_hashes[
            concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
        ]
    ), lengths_to_offsets(counts)


def sort_lists(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each list in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with per-text offsets."""
    hashes, offsets = shingles(texts, width)
    sort_lists(hashes, offsets)
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[offsets[offsets < len(hashes)]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(
        list_sums(is_first_occurrence, offsets)
    )
