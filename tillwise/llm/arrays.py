"""NumPy and Arrow helpers for executor-side code.

Nested lists are stored as flat values plus *offsets*: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash in which every input bit affects every output bit."""
    mixed = values.view(np.uint64) >> 30
    mixed ^= values.view(np.uint64)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def downcast_indices(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to int32 if they all fit."""
    return values.astype(np.int32) if values.max(initial=0) < 2**31 else values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive lists to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def run_ids(mask: np.ndarray) -> np.ndarray:
    """Return each value's zero-based run index, given a mask from ``run_start_mask``."""
    increments = mask.astype(np.int64)
    increments[:1] = 0
    return np.cumsum(increments)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers, or 0 for an empty list."""
    return np.diff(lengths_to_offsets(values)[offsets])


def sliding_uint64_view(padded: bytes | np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 in bytes ``i`` to ``i + 7``."""
    return np.ndarray(memoryview(padded).nbytes - 7, "<u8", padded, strides=(1,))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, along with their offsets."""
    is_large = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
        strings.type
    )
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(
    data: np.ndarray | pa.Buffer,
    offsets: np.ndarray,
    data_type: pa.DataType | None = None,
) -> pa.Array:
    """Build an Arrow array of ``data_type`` (string by default) over ``data`` without copying it."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type or pa.string(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(data)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sha256_per_list(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the SHA-256 digest of each list's bytes."""
    return pa.array(
        [
            sha256(values[start:end]).digest()
            for start, end in pairwise(offsets.tolist())
        ],
        pa.binary(),
    )


def chunk_ranges(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield half-open ranges of lists with at most ``max_values`` values. An oversized list gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` per slice. An oversized value gets its own slice."""
    for batch in batches:
        if batch.num_rows:
            for start, end in chunk_ranges(
                get_string_buffers(batch[column])[1], max_bytes
            ):
                yield batch.slice(start, end - start)
