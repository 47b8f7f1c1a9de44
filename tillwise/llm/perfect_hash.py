"""A minimal perfect hash function over distinct digests, using about four bits per key.

It follows Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for
massive key sets" (2017). Each level hashes the remaining keys into a bit vector and keeps those that
do not collide. A key's slot is the rank of its bit: the number of set bits before it.

Keys are the rows of a matrix of 64-bit words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 200


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64)
    for word in keys.T:
        hashes = mix64(mix64(hashes) + word)
    return (hashes % size).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """The bit vectors of all levels, concatenated as 64-bit words, and the size of each level in bits."""

    bits: np.ndarray
    level_sizes: list[int]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a hash function that maps ``n`` distinct keys one-to-one onto the slots 0 to ``n - 1``."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys are not distinct")
            size = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        )
        return cls(bits.view(np.uint64), [len(level) for level in levels])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to the slot of another key."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_to_slots(keys[pending], level, size)
            prefix_bits = self.bits[positions >> 6] << (63 - (positions & 63)).view(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                word_ranks[positions >> 6] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending, offset = pending[~is_set], offset + size
        return slots
