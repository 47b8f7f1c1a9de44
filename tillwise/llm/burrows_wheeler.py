"""Find long repeats in a batch of byte or symbol strings using the Burrows-Wheeler transform (BWT).

The search follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013). Sorted suffixes that start with the same ``n`` symbols
form an interval. Extending all such intervals backwards by one symbol, breadth first, finds exactly
the adjacent suffixes whose longest common prefix (LCP) has length ``n``. The search stops at the
minimum length, so every remaining adjacent pair has an LCP at least that long.
"""

from __future__ import annotations

import numpy as np

from tillwise.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    run_offsets,
)

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 1 << 21


def _build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols."""
    size = len(symbols)
    position_bits = (size - 1).bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        keys >>= position_bits
        ranks[order] = np.cumsum(run_start_mask(keys), dtype=np.uint64) - 1


class _RunLengthBWT:
    """Run-length encoded BWT that supports backward extension of suffix array intervals."""

    def __init__(self, bwt: np.ndarray) -> None:
        self._bounds = run_offsets(bwt)
        self._run_at = parent_indices(self._bounds)
        symbols = bwt[self._bounds[:-1]]
        order = np.argsort(symbols, kind="stable")
        # LF mapping: adding a run's shift to its rows gives the rows of the suffixes that are one symbol longer.
        self._shift = np.empty(len(symbols), np.int64)
        self._shift[order] = (
            lengths_to_offsets(np.diff(self._bounds)[order])[:-1] - self._bounds[order]
        )
        repeats = np.flatnonzero(~run_start_mask(symbols[order]))
        self._previous_alike = np.full(len(symbols), -1)
        self._previous_alike[order[repeats]] = order[repeats - 1]
        self._next_alike = np.full(len(symbols), len(symbols))
        self._next_alike[order[repeats - 1]] = order[repeats]

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend disjoint intervals backwards, returning one new interval per distinct preceding symbol in each."""
        first = self._run_at[starts]
        last = self._run_at[ends - 1]
        counts = last - first + 1
        runs = concat_ranges(first, counts)
        interval_ids = np.repeat(np.arange(len(starts)), counts)
        start_idx = np.flatnonzero(self._previous_alike[runs] < first[interval_ids])
        end_idx = np.flatnonzero(self._next_alike[runs] > last[interval_ids])
        start_runs = runs[start_idx]
        end_runs = runs[end_idx]
        new_starts = (
            np.maximum(self._bounds[start_runs], starts[interval_ids[start_idx]])
            + self._shift[start_runs]
        )
        new_ends = (
            np.minimum(self._bounds[end_runs + 1], ends[interval_ids[end_idx]])
            + self._shift[end_runs]
        )
        return np.sort(new_starts), np.sort(new_ends)


def _build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Build the LCP array: entry ``i`` is the LCP of sorted suffixes ``i - 1`` and ``i``, capped at ``max_lcp``."""
    run_length_bwt = _RunLengthBWT(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, -1]] = 0
    starts, ends = np.array([0]), np.array([len(bwt)])
    for length in range(max_lcp):
        starts, ends = run_length_bwt.extend(starts, ends)
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the sorted start positions in ``data`` of all repeated substrings of ``min_length`` symbols."""
    num_strings = len(offsets) - 1
    alphabet = range(256)
    if len(data) + num_strings + 256 > MAX_SYMBOLS:
        raise ValueError(f"One transform holds {MAX_SYMBOLS} symbols at most")
    if data.dtype != np.uint8:
        alphabet, data = np.unique(data, return_inverse=True)
    shifted = data.astype(np.min_scalar_type(num_strings + len(alphabet))) + num_strings
    # Terminate each string with a unique sentinel so that no match crosses a string boundary.
    symbols = np.insert(shifted, offsets[1:], np.arange(num_strings))
    suffix_array = _build_suffix_array(symbols, min_length)
    is_long_match = (
        _build_lcp_array(symbols[suffix_array - 1], min_length) == min_length
    )
    is_repeat = np.empty(len(symbols), bool)
    is_repeat[suffix_array] = is_long_match[:-1] | is_long_match[1:]
    return np.flatnonzero(is_repeat[symbols >= num_strings])
