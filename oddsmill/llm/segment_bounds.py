"""Inner product bounds computed from the means and standard deviations of vector segments.

Over a segment of ``n`` components, the inner product of two vectors is ``n`` times the product of
their means, plus the inner product of their residuals. By the Cauchy-Schwarz inequality, the latter
is at most ``n`` times the product of their standard deviations in absolute value. Shorter segments
cost more but give tighter bounds, so pairs are pruned level by level, from coarse to fine.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from oddsmill.llm.arrays import lengths_to_offsets

# Segment length at the finest level, and the factor by which it grows at each coarser level.
_SHORTEST, _BRANCHING = 2, 4


class SegmentStats(NamedTuple):
    """Per-vector segment means and standard deviations for all levels."""

    means: np.ndarray
    deviations: np.ndarray

    def take(self, rows: np.ndarray | slice) -> SegmentStats:
        return SegmentStats(self.means[rows], self.deviations[rows])


class SegmentLevels:
    """The segment hierarchy for vectors of a given width, from one segment to the finest level."""

    def __init__(self, width: int):
        segment_sizes = [_SHORTEST]
        while segment_sizes[0] < width:
            segment_sizes.insert(0, segment_sizes[0] * _BRANCHING)
        self._starts = [np.arange(0, width, size) for size in segment_sizes]
        self._lengths = [np.diff(starts, append=width) for starts in self._starts]
        self._columns = [
            slice(*span)
            for span in pairwise(lengths_to_offsets(list(map(len, self._starts))))
        ]
        # Statistics are stored in single precision. This is the maximum rounding error of a bound,
        # relative to the vector norms.
        self._error = (width + 8) * 2.0**-22
        self._width = width

    def __len__(self) -> int:
        return len(self._starts)

    def summarize(self, vectors: np.ndarray) -> SegmentStats:
        means, deviations = [], []
        for starts, lengths in zip(self._starts, self._lengths):
            means.append(np.add.reduceat(vectors, starts, axis=1) / lengths)
            residuals = vectors - np.repeat(means[-1], lengths, axis=1)
            deviations.append(
                np.sqrt(
                    np.add.reduceat(residuals * residuals, starts, axis=1) / lengths
                )
            )
        return SegmentStats(
            *(np.hstack(parts, dtype=np.float32) for parts in (means, deviations))
        )

    def bounds(
        self, level: int, left: SegmentStats, right: SegmentStats
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper inner product bounds for every pair from `left` and `right`."""
        columns = self._columns[level]
        lengths = self._lengths[level].astype(np.float32)
        center = (left.means[:, columns] * lengths) @ right.means[:, columns].T
        radius = (left.deviations[:, columns] * lengths) @ right.deviations[
            :, columns
        ].T
        radius += (self._error * self._norms(right).max(initial=0) * self._norms(left))[
            :, None
        ]
        return center - radius, center + radius

    def narrow(
        self,
        is_candidate: np.ndarray,
        left: SegmentStats,
        right: SegmentStats,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> None:
        """Prune, in place, pairs whose score cannot fall in the range given for their `left` row.

        Each level is computed only for vectors that still have a candidate after earlier levels.
        """
        for level in range(len(self)):
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            if not len(rows):
                return
            lower, upper = self.bounds(level, left.take(rows), right.take(columns))
            overlaps_range = (upper >= min_scores[rows, None]) & (
                lower <= max_scores[rows, None]
            )
            if overlaps_range.shape == is_candidate.shape:
                is_candidate &= overlaps_range
            else:
                is_candidate[np.ix_(rows, columns)] &= overlaps_range

    def _norms(self, stats: SegmentStats) -> np.ndarray:
        return np.hypot(stats.means[:, 0], stats.deviations[:, 0]) * self._width**0.5


@cache
def levels_for(width: int) -> SegmentLevels:
    return SegmentLevels(width)
