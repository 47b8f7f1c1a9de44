"""Jaccard self-join of a bounded batch of sets, using a single traversal of their prefix tree.

Each set is a path of ascending tokens, so sets with a common prefix share nodes. The traversal tracks
the probe sets that could still match a set below the current node, along with their running overlaps.
These are updated once per edge rather than once per set below it. A probe is pruned when even the
longest remaining suffix cannot reach the threshold, and a subtree is skipped once no probes remain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets, parent_indices


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


class _PrefixTree:
    """A path-compressed trie. A node is a range of the sorted paths, and its children are subranges."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        offsets = lengths_to_offsets(np.array([len(tokens) for tokens in sets]))
        _, ranks, token_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # A token that occurs in only one set cannot contribute to any overlap.
        is_shared = token_counts[ranks] > 1
        ranks = (np.cumsum(token_counts > 1) - 1)[ranks[is_shared]]
        rows = parent_indices(offsets)[is_shared]
        paths = np.split(ranks, np.searchsorted(rows, np.arange(1, len(sets))))
        self.order = np.array(
            sorted(range(len(sets)), key=lambda row: paths[row].astype(">u4").tobytes())
        )
        self.paths = [paths[row] for row in self.order]
        self.lengths = np.array([len(path) for path in self.paths])
        self._common = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self.paths)]
        )
        self._members = np.zeros((len(sets), ranks.max(initial=0) // 64 + 1), np.uint64)
        np.add.at(
            self._members,
            (np.argsort(self.order)[rows], ranks >> 6),
            1 << (ranks & 63).view(np.uint64),
        )

    def depth(self, start: int, end: int) -> int:
        """Return the depth, in tokens, of the node covering this range of paths."""
        return int(
            self._common[start : end - 1].min()
            if end - start > 1
            else self.lengths[start]
        )

    def children(self, start: int, end: int, depth: int) -> Iterator[tuple[int, int]]:
        """Return the path range of each child of a node."""
        return pairwise(
            [
                start,
                *(
                    start + 1 + np.flatnonzero(self._common[start : end - 1] == depth)
                ).tolist(),
                end,
            ]
        )

    def along_edge(
        self, probes: np.ndarray, path_index: int, parent_depth: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count how many tokens of each probe an edge matches, and how many it consumes in the global order."""
        low = int(self.paths[path_index][parent_depth - 1]) + 1 if parent_depth else 0
        high = int(self.paths[path_index][depth - 1])
        word_range = slice(low >> 6, (high >> 6) + 1)
        consumed = self._members[probes, word_range]
        consumed[:, 0] &= np.uint64(2**64 - 2 ** (low & 63))
        consumed[:, -1] &= np.uint64(2 ** ((high & 63) + 1) - 1)
        matched = consumed & self._members[path_index, word_range]
        return np.bitwise_count(matched).sum(1, np.int64), np.bitwise_count(
            consumed
        ).sum(1, np.int64)


def find_similar_sets(
    sets: Sequence[np.ndarray], sizes: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set index, matching indices)``, reporting each pair with a similarity of at least ``percent`` once.

    ``sizes`` holds the full set sizes, since ``sets`` may omit tokens that occur in no other set.
    """
    tree = _PrefixTree(sets)
    sizes = sizes[tree.order]
    stack = [
        (
            0,
            len(sets),
            0,
            np.arange(len(sets)),
            np.zeros(len(sets), np.int64),
            tree.lengths,
        )
    ]
    while stack:
        start, end, parent_depth, probes, overlap, remaining = stack.pop()
        depth = tree.depth(start, end)
        if depth > parent_depth:
            matched, consumed = tree.along_edge(probes, start, parent_depth, depth)
            overlap = overlap + matched
            remaining = remaining - consumed
        max_overlap = overlap + np.minimum(
            remaining, tree.lengths[start:end].max() - depth
        )
        is_candidate = (probes < end - 1) & (
            (100 + percent) * max_overlap
            >= percent * (sizes[probes] + sizes[start:end].min())
        )
        if not is_candidate.any():
            continue
        if end - start == 1:
            yield int(tree.order[start]), tree.order[probes[is_candidate]]
        else:
            probe_state = (
                probes[is_candidate],
                overlap[is_candidate],
                remaining[is_candidate],
            )
            stack += [
                (*child, depth, *probe_state)
                for child in tree.children(start, end, depth)
            ]


def find_similarity_components(
    sets: Sequence[np.ndarray], sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Label each set with the smallest index in its connected component of the similarity graph."""
    components = np.arange(len(sets))
    for row, matches in find_similar_sets(sets, sizes, percent):
        merge_mask = np.zeros(len(sets), bool)
        merge_mask[components[matches]] = merge_mask[components[row]] = True
        components[merge_mask[components]] = merge_mask.argmax()
    return components
