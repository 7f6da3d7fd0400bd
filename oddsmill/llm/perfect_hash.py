"""A minimal perfect hash function using about 3.3 bits per key (BBHash; Limasset et al., 2017).

Keys are hashed into a bit array with two bits per key. A key with no collision sets its bit, and
colliding keys are rehashed into a smaller array at the next level. A key's slot is the rank of its
bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

import numpy as np

from oddsmill.llm.arrays import mix64, lengths_to_offsets


class RankedBits:
    """A bit array in 64-bit words with rank queries (the number of set bits before a position)."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, flags: np.ndarray) -> RankedBits:
        return cls(
            np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view(
                "<u8"
            )
        )

    def is_set(self, positions: np.ndarray) -> np.ndarray:
        return (self.words[positions >> 6] >> (positions & 63).view(np.uint64)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._set_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )


class PerfectHash:
    """Maps n distinct 128-bit keys, given as an array of shape (n, 2), to slots 0 to n - 1."""

    def __init__(self, level_sizes: list[int], bits: RankedBits):
        self.level_sizes, self.bits = level_sizes, bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == 64:
                raise ValueError("the keys are not distinct")
            size = 2 * len(keys) + 64
            positions = _hash_to_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        flags = np.concatenate([np.empty(0, bool), *levels])
        return cls([len(level) for level in levels], RankedBits.of(flags))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Keys not seen at build time map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            if len(pending) == 0:
                break
            positions = level_offset + _hash_to_positions(keys[pending], level, size)
            is_resolved = self.bits.is_set(positions)
            slots[pending[is_resolved]] = self.bits.rank(positions[is_resolved])
            pending = pending[~is_resolved]
            level_offset = level_offset + size
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    high, low = keys.view(np.uint64).T
    return (mix64(low + mix64(high + level)) % size).view(np.int64)
