"""Elias-Fano encoding of sorted integers, searchable without decompression.

Each value is split into high and low bits. The low bits are bit-packed. The high part ``h`` of the value
at index ``i`` sets bit ``h + i`` of a bit vector, so ones count values and zeros count high parts.
"""

from __future__ import annotations

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets, sliding_uint64_view, run_offsets

_MAX_LOW_BITS = 56
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)
# Lookup table: entry 8 * byte + rank is the position of the byte's set bit with that rank.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


def _pack_low_bits(lows: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack values of ``width`` bits, with trailing padding. Every 64 values fill ``width`` words."""
    columns = (
        np.append(lows, np.zeros(128 - len(lows) % 64, np.int64))
        .view(np.uint64)
        .reshape(-1, 64)
        .T
    )
    words = np.zeros((width + 1, columns.shape[1]), np.uint64)
    for i, column in enumerate(columns):
        word_idx, shift = divmod(i * width, 64)
        words[word_idx] |= column << shift
        if shift + width > 64:
            words[word_idx + 1] = column >> 64 - shift
    return np.append(words[:width].T, np.uint64(0))


def encode_ascending(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, non-decreasing array of non-negative integers as 64-bit words."""
    count, max_value = len(values), int(values[-1])
    low_bits = min(max((max_value // count).bit_length() - 1, 0), _MAX_LOW_BITS)
    lows = _pack_low_bits(values & ((1 << low_bits) - 1), low_bits)
    bit_vector = np.zeros(64 * (((max_value >> low_bits) + count) // 64 + 2), bool)
    bit_vector[(values >> low_bits) + np.arange(count)] = True
    highs = np.packbits(bit_vector, bitorder="little").view(np.uint64)
    return np.concatenate(
        [np.array([max_value, low_bits, len(lows)], np.uint64), lows, highs]
    )


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given rank in each word, using cumulative per-byte popcounts."""
    ranks = ranks.view(np.uint64)
    prefix_counts = (
        np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
    )
    skipped_byte_mask = (
        (ranks * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - prefix_counts
    ) & _BYTE_MSB_MASK
    shift = np.bitwise_count(skipped_byte_mask).astype(np.uint64) << 3
    lookup_idx = (
        (words >> shift & 255) * 8 + ranks - (prefix_counts << 8 >> shift & 255)
    )
    return shift.view(np.int64) + _SELECT_IN_BYTE[lookup_idx.view(np.int64)]


class EliasFanoSequence:
    """Zero-copy reader for the output of ``encode_ascending``, for example from a memory-mapped file."""

    def __init__(self, encoded: np.ndarray) -> None:
        self._largest, self._low_bits, num_low_words = encoded[:3].tolist()
        self._low_mask = (1 << self._low_bits) - 1
        self._lows = sliding_uint64_view(encoded[3 : 3 + num_low_words])
        self._highs = encoded[3 + num_low_words :]
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def _low(self, indices: np.ndarray) -> np.ndarray:
        if not self._low_bits:
            return np.zeros_like(indices)
        bit_offsets = indices * self._low_bits
        return (
            self._lows[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & self._low_mask
        )

    def _count_up_to(self, highs: np.ndarray) -> np.ndarray:
        """For each of ``highs``, count the values whose high part is less than or equal to it."""
        word_idx = np.searchsorted(self._zeros_before, highs, "right") - 1
        return (
            64 * word_idx
            + _select_in_word(
                ~self._highs[word_idx], highs - self._zeros_before[word_idx]
            )
            - highs
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        word_idx = np.searchsorted(self._ones_before, indices, "right") - 1
        highs = (
            64 * word_idx
            + _select_in_word(
                self._highs[word_idx], indices - self._ones_before[word_idx]
            )
            - indices
        )
        return highs << self._low_bits | self._low(indices)

    def successor(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index in each range with a value >= the target (or the range end), and an exact-match mask."""
        targets = np.minimum(targets, self._largest + 1)
        highs, lows = targets >> self._low_bits, targets & self._low_mask
        runs = run_offsets(highs)
        highs, run_lengths = highs[runs[:-1]], np.diff(runs)
        bucket_starts = np.where(
            highs > 0, self._count_up_to(np.maximum(highs - 1, 0)), 0
        )
        starts, ends = (
            count.repeat(run_lengths).clip(starts, ends)
            for count in (bucket_starts, self._count_up_to(highs))
        )
        # Remaining values share the target's high part. Binary search ranges of similar size together, in fixed steps.
        steps = np.frexp(ends - starts)[1].astype(np.uint8)
        order = np.argsort(steps, kind="stable")
        indices = starts[order]
        limits = ends[order]
        target_lows = lows[order]
        for step, offset in reversed(
            list(enumerate(np.cumsum(np.bincount(steps))[:-1]))
        ):
            probes = np.minimum(indices[offset:] + (1 << step), limits[offset:])
            indices[offset:] += (probes - indices[offset:]) * (
                self._low(probes - 1) < target_lows[offset:]
            )
        starts[order] = indices
        return starts, (starts < ends) & (self._low(starts) == lows)
