"""Vectorized byte-pair encoding (BPE) of word batches, split at boundaries that no merge can cross.

A merge can join two bytes only if they are adjacent in some vocabulary token. Any other pair is a
guaranteed token boundary, so the *fragments* between boundaries are merged independently and concatenated.
Short fragments are processed together, one merge each per step. The rare long ones use a priority queue.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping

import numpy as np
import pandas as pd

from tillwise.llm.arrays import lengths_to_offsets, list_sums

MAX_SHORT_FRAGMENT = 48

_NO_MERGE = np.iinfo(np.int32).max
_REMOVED = -1
# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {
    256 + i: byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def spelled_bytes(letters: str) -> bytes:
    """Decode a string in the byte-level alphabet to raw bytes."""
    return letters.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


class BPEModel:
    """BPE encoder built from the ``model`` section of a tokenizer file."""

    def __init__(self, model: Mapping) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = sorted(
            map(chr, [*_PRINTABLE_BYTES, *_CODE_POINT_TO_BYTE]), key=spelled_bytes
        )
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + suffix] for char in alphabet])

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._rank_of = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(np.fromiter(self._rank_of, np.int64))
        self._ranks = np.array([*self._rank_of.values(), _NO_MERGE])
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        token_bytes = [spelled_bytes(token.removesuffix(suffix)) for token in vocab]
        data = np.frombuffer(b"".join(token_bytes), np.uint8)
        inner_idx = np.setdiff1d(
            np.arange(len(data)),
            lengths_to_offsets(np.array([len(raw) for raw in token_bytes])),
        )
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[data[inner_idx - 1], data[inner_idx]] = True

    def fragment_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return fragment offsets: the word boundaries plus every position that no merge can cross."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the token ids and their per-word offsets."""
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        fragment_offsets = self.fragment_bounds(data, offsets)
        starts = fragment_offsets[:-1]
        lengths = np.diff(fragment_offsets)
        self._merge_short(symbols, starts, lengths)
        for i in np.flatnonzero(lengths > MAX_SHORT_FRAGMENT):
            self._merge_long(symbols[fragment_offsets[i] : fragment_offsets[i + 1]])
        keep_mask = symbols != _REMOVED
        return symbols[keep_mask], lengths_to_offsets(list_sums(keep_mask, offsets))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[
            self._pairs.get_indexer((left << 32 | right).ravel())
        ].reshape(left.shape)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, with one matrix per fragment length. Each merge moves a row to the next narrower matrix."""
        rows = np.empty((0, MAX_SHORT_FRAGMENT), np.int64)
        row_starts = np.empty(0, np.int64)
        for length in range(MAX_SHORT_FRAGMENT, 1, -1):
            columns = np.arange(length)
            new_starts = starts[lengths == length]
            rows = np.concatenate([rows, symbols[new_starts[:, None] + columns]])
            row_starts = np.append(row_starts, new_starts)
            symbols[new_starts[:, None] + columns] = _REMOVED

            ranks = self._rank(rows[:, :-1], rows[:, 1:])
            best_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(rows)), best_pos]
            done = best_rank == _NO_MERGE
            symbols[row_starts[done, None] + columns] = rows[done]
            rows = rows[~done]
            row_starts = row_starts[~done]
            best_pos = best_pos[~done]
            best_rank = best_rank[~done]
            rows = np.where(columns[:-1] < best_pos[:, None], rows[:, :-1], rows[:, 1:])
            rows[np.arange(len(rows)), best_pos] = self._merged_ids[best_rank]
        symbols[row_starts] = rows[:, 0]

    def _merge_long(self, symbols: np.ndarray) -> None:
        """Merge one fragment in place, always taking the leftmost pair with the lowest rank."""
        ids = [*symbols.tolist(), _REMOVED]
        prev_pos = array("i", range(-1, len(ids) - 1))
        next_pos = array("i", range(1, len(ids) + 1))

        def get_pair_rank(pos: int) -> int:
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]], _NO_MERGE)

        heap = np.sort(
            self._rank(symbols[:-1], symbols[1:]) << 32 | np.arange(len(symbols) - 1)
        ).tolist()
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank == _NO_MERGE:
                break
            if rank == get_pair_rank(pos):
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = int(self._merged_ids[rank]), _REMOVED
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in (prev_pos[pos], pos):
                    if changed_pos >= 0:
                        heapq.heappush(
                            heap, get_pair_rank(changed_pos) << 32 | changed_pos
                        )
        symbols[:] = ids[:-1]
