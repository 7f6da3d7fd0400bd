"""Nearest-centroid search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each dimension has a list of the centroids sorted by their value in it. All lists are scanned
outward from the query vector's values, one entry per step, and a centroid's exact distance is
computed on its first visit. In every dimension, an unvisited centroid is at least as far away as
the next entry, so the search stops once the sum of these squared gaps exceeds the best distance.
The inequality must be strict, since a centroid with a lower index could still tie.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from oddsmill.llm.arrays import lengths_to_offsets

# Sentinel distance for entries beyond either end of a sorted list.
_INFINITE_DISTANCE = 1 << 62
# Maximum number of (vector, dimension) or (vector, centroid) pairs held in memory at once.
_MAX_CELLS = 1 << 17


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid, squared distance and number of centroids visited."""

    clusters: np.ndarray
    distances: np.ndarray
    met: np.ndarray


class CentroidLists:
    """An index of integer centroids, with one sorted list per dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        order = np.argsort(centroids.T, kind="stable")
        padding = [(0, 0), (1, 1)]
        self._numbers = np.pad(order, padding)
        self._values = np.pad(
            np.take_along_axis(centroids.T, order, 1),
            padding,
            constant_values=(-_INFINITE_DISTANCE, _INFINITE_DISTANCE),
        )

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find the nearest centroids by squared Euclidean distance; ties go to the lowest index."""
        batch_size = max(_MAX_CELLS // max(self.centroids.shape), 1)
        results = (
            self._search(vectors[start : start + batch_size])
            for start in range(0, len(vectors), batch_size)
        )
        return NearestCentroids(*map(np.concatenate, zip(*results)))

    def _search(self, vectors: np.ndarray) -> NearestCentroids:
        num_centroids = len(self.centroids)
        distances = np.full((len(vectors), num_centroids), np.iinfo(np.int64).max)
        is_visited = np.zeros(distances.shape, bool)
        cursor_ids, steps = self._walks(vectors)
        active_rows = np.arange(len(vectors))
        for reached_ids, frontier in steps:
            is_reached = np.zeros((len(active_rows), num_centroids), bool)
            is_reached.put(
                reached_ids.take(cursor_ids)
                + num_centroids * np.arange(len(active_rows))[:, None],
                True,
            )
            rows, centroid_ids = np.nonzero(is_reached & ~is_visited[active_rows])
            rows = active_rows[rows]
            diffs = vectors[rows] - self.centroids[centroid_ids]
            distances[rows, centroid_ids] = np.einsum("ij,ij->i", diffs, diffs)
            is_visited[rows, centroid_ids] = True
            is_active = frontier.take(cursor_ids).sum(axis=1) <= distances[
                active_rows
            ].min(axis=1)
            is_active &= ~is_visited[active_rows].all(axis=1)
            active_rows = active_rows[is_active]
            cursor_ids = cursor_ids[is_active]
            if not len(active_rows):
                break
        return NearestCentroids(
            distances.argmin(axis=1), distances.min(axis=1), is_visited.sum(axis=1)
        )

    def _walks(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, ...]]]:
        """Return each vector component's cursor ID and an iterator that advances all cursors.

        Vectors with the same value in a dimension scan its list identically, so they share a cursor.
        """
        unique_values, inverses = zip(
            *(np.unique(column, return_inverse=True) for column in vectors.T)
        )
        positions = [
            dimension * len(sorted_values)
            + np.searchsorted(sorted_values, query_values)
            for dimension, (sorted_values, query_values) in enumerate(
                zip(self._values, unique_values)
            )
        ]
        cursor_ids = (
            np.column_stack(inverses)
            + lengths_to_offsets(list(map(len, unique_values)))[:-1]
        )
        return cursor_ids, self._steps(
            np.concatenate(unique_values), np.concatenate(positions)
        )

    def _steps(
        self, query_values: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per step, the centroid each cursor reaches and its squared gap to the next one."""
        left = right - 1
        left_gap = query_values - self._values.take(left)
        right_gap = self._values.take(right) - query_values
        for _ in self.centroids:
            moves_left = left_gap <= right_gap
            reached_ids = self._numbers.take(np.where(moves_left, left, right))
            left = left - moves_left
            right = right + ~moves_left
            left_gap = query_values - self._values.take(left)
            right_gap = self._values.take(right) - query_values
            yield reached_ids, np.minimum(left_gap, right_gap) ** 2
