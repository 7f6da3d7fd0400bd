"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. Keys must be non-negative."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(run_offsets(keys[order]).tolist()):
        yield int(keys[order[start]]), order[start:end]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's full contents, reading eight bytes at a time."""
    data, starts, sizes = (
        values.tobytes(),
        starts * values.itemsize,
        (ends - starts) * values.itemsize,
    )
    word_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    word_counts = (sizes + 7) >> 3
    offsets = lengths_to_offsets(word_counts)
    byte_steps = 8 * np.arange(offsets[-1])
    word_starts = np.repeat(starts - 8 * offsets[:-1], word_counts) + byte_steps
    remaining_bytes = np.repeat(sizes + 8 * offsets[:-1], word_counts) - byte_steps
    words = word_view[word_starts] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        mix64(mix64(words) + remaining_bytes.view(np.uint64)), out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[offsets])


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of numbers into one binary value, which Spark transfers as opaque bytes."""
    byte_offsets = offsets if values.itemsize == 1 else offsets * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat numeric array and row offsets."""
    rows = column.cast(pa.large_binary())
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    _, offset_buffer, data_buffer = rows.buffers()
    if len(rows) == 0 or data_buffer is None:
        return np.empty(0, dtype), np.zeros(len(rows) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


class HashLookup:
    """Looks up 64-bit hashes in a sorted array, using a bitmap prefilter to reject most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._mask = (1 << min(len(keys).bit_length() + 6, 24)) - 1
        self._may_hold = np.zeros(self._mask + 1, bool)
        self._may_hold[keys.view(np.int64) & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into `hashes` (ascending) and `keys`."""
        candidates = np.flatnonzero(self._may_hold[hashes.view(np.int64) & self._mask])
        match_starts = np.searchsorted(self.keys, hashes[candidates], "left")
        match_counts = (
            np.searchsorted(self.keys, hashes[candidates], "right") - match_starts
        )
        return np.repeat(candidates, match_counts), concat_ranges(
            match_starts, match_counts
        )
