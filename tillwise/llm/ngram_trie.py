"""One shard of an n-gram model as a trie of Elias-Fano coded levels.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level stores *pointers*, the start offsets of each parent's children, and the children's
word ids. Each id is added to the last value before its parent's range, which makes the whole level
monotonic, so a child can be found by a successor search relative to that base value.

The input is *windows*: columns of 1-based word ids, where 0 marks a missing or unknown word.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets, run_start_mask, run_offsets, run_ids
from tillwise.llm.elias_fano import EliasFanoSequence, encode_ascending

# Probabilities are quantised to one byte, as multiples of this step in -log10. The last code means probability 0.
LOG_STEP = 0.05
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(10 ** (-LOG_STEP * np.arange(IMPOSSIBLE)), 0.0)

# Small enough for the working arrays of a search to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Encode positive probabilities as the indices of their nearest ``PROBABILITIES`` in log space."""
    return np.minimum(
        np.rint(-np.log10(probabilities) / LOG_STEP), IMPOSSIBLE - 1
    ).astype(np.uint8)


def distinct_windows(windows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct window, in sorted order, and the inverse mapping from rows to windows."""
    keys = windows[0].astype(np.int64)
    for column in windows[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = distinct_windows([keys])[1]
        keys *= radix
        keys += column
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = run_ids(is_run_start)
    return order.compress(is_run_start), inverse


def build_trie(
    windows: Sequence[np.ndarray],
    counts: np.ndarray,
    global_counts: Sequence[np.ndarray],
    discount: float,
) -> list[np.ndarray]:
    """Build each level's pointers, ids, discounted probabilities and back-off weights from sorted distinct windows.

    A node's probability is its discounted count divided by the count of its context. Its back-off weight
    is the mass discounted from its children. ``global_counts`` holds the counts of each window's unigram
    and bigram prefixes across all shards, or 0 if the prefix occurs only in this shard. The first level
    is only an index; unigram probabilities are stored in the vocabulary.
    """
    cumulative_counts = lengths_to_offsets(counts)
    is_run_start = np.zeros(len(counts), bool)
    parents = np.zeros(1, np.int64)
    parent_counts = None
    arrays = []
    for depth, column in enumerate(windows):
        is_run_start |= run_start_mask(column)
        starts = np.flatnonzero(is_run_start)
        is_word = column[starts] > 0
        nodes = starts[is_word]
        node_counts = np.diff(cumulative_counts[np.append(starts, len(counts))])[
            is_word
        ]
        if depth < len(global_counts):
            node_counts = np.maximum(node_counts, global_counts[depth][nodes])
        pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
        num_children = np.diff(pointers)

        gaps = np.diff(column[nodes], prepend=0)
        first_children = pointers[:-1][num_children > 0]
        gaps[first_children] = column[nodes[first_children]]
        probs = backoffs = np.empty(0, np.uint8)
        if depth > 0:
            probs = quantise(
                (node_counts - discount) / np.repeat(parent_counts, num_children)
            )
        if depth > 1:
            arrays[-1] = quantise(
                np.where(num_children > 0, discount * num_children / parent_counts, 1.0)
            )
        arrays += [
            encode_ascending(pointers),
            encode_ascending(lengths_to_offsets(gaps)),
            probs,
            backoffs,
        ]
        parents, parent_counts = nodes, node_counts
    return arrays


class Trie:
    """Searches the arrays returned by ``build_trie`` without decoding them."""

    def __init__(self, arrays: Sequence[np.ndarray]) -> None:
        self._levels = [
            (EliasFanoSequence(pointers), EliasFanoSequence(ids), probs, backoffs)
            for pointers, ids, probs, backoffs in batched(arrays, 4)
        ]

    def look_up(self, windows: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the quantised probability and back-off weight of each window's prefixes, from the bigram up."""
        rows, inverse = distinct_windows(windows)
        batches = np.array_split(rows, len(rows) // _WINDOW_BATCH_SIZE + 1)
        codes = [self._walk([column[batch] for column in windows]) for batch in batches]
        return [np.concatenate(chunks)[inverse] for chunks in zip(*codes, strict=True)]

    def _walk(self, windows: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Traverse the trie for sorted windows, reading each context and searching for each child only once."""
        size = len(windows[0])
        rows = np.arange(size)
        nodes = np.zeros(size, np.int64)
        codes = []
        for column, (pointers, ids, probs, backoffs) in zip(
            windows, self._levels, strict=True
        ):
            is_run_start = run_start_mask(nodes) | run_start_mask(column[rows])
            query_starts = np.flatnonzero(is_run_start)
            contexts = nodes[query_starts]
            word_ids = column[rows[query_starts]]
            context_offsets = run_offsets(contexts)
            parents, counts = contexts[context_offsets[:-1]], np.diff(context_offsets)
            lower, upper = pointers.at(parents), pointers.at(parents + 1)
            bases, start, end = (
                values.repeat(counts)
                for values in (ids.at(lower), lower + 1, upper + 1)
            )
            positions, found = ids.successor(bases + word_ids, start, end)
            query_ids = run_ids(is_run_start)
            matched = np.flatnonzero(found[query_ids])
            rows = rows[matched]
            nodes = positions[query_ids[matched]] - 1
            for level_codes, default_code in ((probs, IMPOSSIBLE), (backoffs, CERTAIN)):
                codes.append(np.full(size, default_code, np.uint8))
                if len(level_codes):
                    codes[-1][rows] = level_codes[nodes]
        return codes[2:]
