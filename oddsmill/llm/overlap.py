"""Set similarity join over a bounded number of sets, using the PPJoin+ filters.

Each set's n-grams are sorted rarest first. Two sets can match only if their prefixes share an
n-gram (prefix filter), their sizes are close (length filter), enough n-grams follow the first
shared one (positional filter), and those n-grams are similarly distributed (suffix filter).
See Xiao, Wang, Lin and Yu, 2008.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import Any, NamedTuple

import numpy as np

from oddsmill.llm.arrays import offsets_to_parent_indices, concat_ranges

_SUFFIX_PARTS = 32


class SimilarityThreshold(NamedTuple):
    """A minimum similarity, stored as an integer ratio to avoid rounding errors at the boundary.

    `length_allows` and `is_met` accept NumPy arrays or Spark columns.
    """

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> SimilarityThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def share_of(self, size: Any) -> Any:
        """Return ``ceil(size * threshold)``, the minimum overlap for a set of this size."""
        return -(-size * self.above // self.below)

    def length_allows(self, size: Any, min_size: Any, max_size: Any) -> Any:
        """Return whether a set of `size` could match one whose size is in the given range."""
        return (self.below * max_size >= self.above * size) & (
            self.below * size >= self.above * min_size
        )

    def is_met(self, overlap: Any, size: Any, other_size: Any) -> Any:
        """Return whether two sets with this overlap meet the Jaccard similarity threshold."""
        return (self.above + self.below) * overlap >= self.above * (size + other_size)


class Tile:
    """A block of sets, numbered from 0, with an inverted index of their prefixes.

    `grams` holds each set's n-grams, rarest first. N-grams unique to one set are omitted: they
    would sort first and never match, so they are counted only in `sizes`.
    """

    def __init__(
        self,
        grams: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: SimilarityThreshold,
    ):
        self._starts = offsets[:-1]
        self._ends = offsets[1:]
        self._sizes, self._threshold = sizes, threshold
        distinct_grams, self._ranks = np.unique(grams, return_inverse=True)
        self._owners = offsets_to_parent_indices(offsets)
        self._owner_and_rank = (self._owners << 32) | self._ranks
        self._is_in_probe = np.zeros(len(distinct_grams), bool)
        self._prefix_ends = self._ends - threshold.share_of(sizes) + 1
        prefix_positions = concat_ranges(self._starts, self._prefix_ends - self._starts)
        self._index = prefix_positions[np.argsort(self._ranks[prefix_positions])]
        self._index_ranks = self._ranks[self._index]

    def candidates(self, probe: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return the sets marked in `is_eligible` that pass all filters against set `probe`."""
        candidate_ids, probe_pos, candidate_pos = self._first_meetings(
            probe, is_eligible
        )
        probe_size = self._sizes[probe]
        candidate_sizes = self._sizes[candidate_ids]
        max_overlap = np.minimum(
            self._ends[probe] - probe_pos, self._ends[candidate_ids] - candidate_pos
        )
        mask = self._threshold.length_allows(
            probe_size, candidate_sizes, candidate_sizes
        )
        mask &= self._threshold.is_met(max_overlap, probe_size, candidate_sizes)
        candidate_ids = candidate_ids[mask]
        if len(candidate_ids) == 0:
            return candidate_ids
        bounds = self._suffix_bounds(
            probe, candidate_ids, probe_pos[mask], candidate_pos[mask]
        )
        return candidate_ids[
            self._threshold.is_met(bounds, probe_size, candidate_sizes[mask])
        ]

    def verified(
        self, probe: int, candidate_ids: Iterator[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield each candidate that meets the threshold against `probe`, with its exact overlap."""
        probe_ranks = self._ranks[self._starts[probe] : self._ends[probe]]
        self._is_in_probe[probe_ranks] = True
        for candidate_id in candidate_ids:
            candidate_ranks = self._ranks[
                self._starts[candidate_id] : self._ends[candidate_id]
            ]
            overlap = np.count_nonzero(self._is_in_probe[candidate_ranks])
            if self._threshold.is_met(
                overlap, self._sizes[probe], self._sizes[candidate_id]
            ):
                yield candidate_id, overlap
        self._is_in_probe[probe_ranks] = False

    def _first_meetings(
        self, probe: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sets passing the prefix filter, and both positions of the rarest shared n-gram."""
        prefix = np.arange(self._starts[probe], self._prefix_ends[probe])
        posting_starts = np.searchsorted(self._index_ranks, self._ranks[prefix], "left")
        counts = (
            np.searchsorted(self._index_ranks, self._ranks[prefix], "right")
            - posting_starts
        )
        probe_pos = np.repeat(prefix, counts)
        candidate_pos = self._index[concat_ranges(posting_starts, counts)]
        eligible = np.flatnonzero(is_eligible[self._owners[candidate_pos]])
        candidate_ids, first_matches = np.unique(
            self._owners[candidate_pos[eligible]], return_index=True
        )
        return (
            candidate_ids,
            probe_pos[eligible[first_matches]],
            candidate_pos[eligible[first_matches]],
        )

    def _suffix_bounds(
        self,
        probe: int,
        candidate_ids: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Bound the overlap: split both suffixes at the same pivots and sum the shorter lengths."""
        start = self._starts[probe]
        end = self._ends[probe]
        pivots = start + (end - start) * np.arange(_SUFFIX_PARTS) // _SUFFIX_PARTS
        candidate_pivots = np.searchsorted(
            self._owner_and_rank, (candidate_ids << 32)[:, None] | self._ranks[pivots]
        )
        probe_splits = np.maximum(np.append(pivots, end), probe_pos[:, None])
        candidate_splits = np.maximum(
            np.column_stack([candidate_pivots, self._ends[candidate_ids]]),
            candidate_pos[:, None],
        )
        return np.minimum(np.diff(probe_splits), np.diff(candidate_splits)).sum(axis=1)
