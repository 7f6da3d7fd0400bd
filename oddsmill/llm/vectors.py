"""Embedding preprocessing and per-query top-k results for the vector operators.

An embedding table has an integer ``vec_id`` and a numeric array ``embedding``. All operators ignore
rows with a null id, a null vector, or a null or non-finite component. Rows are deduplicated by id,
keeping the one that sorts last by vector and any extra columns.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.arrays import offsets_to_parent_indices, run_offsets

# Dot products and squared distances of integer vectors up to this squared norm fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**60


def select_finite_vectors(
    embeddings: DataFrame, *extra_cols: Column, where: str = "true"
) -> DataFrame:
    """Select ``vec_id``, ``vector`` as doubles and `extra_cols` from the valid, deduplicated rows.

    The SQL predicate `where` applies an additional filter. Vectors are shuffled only if a check on
    the id column alone finds duplicates.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
        *extra_cols,
    ).dropna(subset="vec_id")
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    valid_vectors = vectors.filter(
        f"forall(vector, x -> abs(x) < double('inf')) AND ({where})"
    )
    if vectors.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return valid_vectors
    return (
        valid_vectors.groupBy("vec_id")
        .agg(F.max(F.struct("*")).alias("row"))
        .select("row.*")
    )


def lists_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad rows to `width` so they can be multiplied with vectors of that width."""
    if matrix.shape[1] == width:
        return matrix
    return np.pad(matrix[:, :width], [(0, 0), (0, max(width - matrix.shape[1], 0))])


def quantize(matrix: np.ndarray, scale: float) -> np.ndarray:
    """Quantize each component to ``floor(scale * x)``. Raise if 64-bit scores could overflow."""
    quantized = np.floor(scale * matrix)
    if np.einsum("ij,ij->i", quantized, quantized).max(initial=0) > _MAX_SQUARED_NORM:
        raise OverflowError(
            f"a vector is too long for 64-bit integer scores at scale {scale}"
        )
    return quantized.astype(np.int64)


class SearchResults(NamedTuple):
    """Scored results for a set of queries. `searches` holds each row's query index."""

    searches: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def nothing(cls, score_type: type) -> SearchResults:
        return cls(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type)
        )

    def take(self, indices: np.ndarray) -> SearchResults:
        return SearchResults(*(column[indices] for column in self))

    def best_with(self, others: list[SearchResults], count: int) -> SearchResults:
        """Merge with `others` and return the top `count` rows per query, in rank order.

        Ties are broken by ascending id.
        """
        combined = SearchResults(*map(np.concatenate, zip(self, *others)))
        ranked = combined.take(
            np.lexsort((combined.ids, -combined.scores, combined.searches))
        )
        return ranked.take(ranked.places() < count)

    def places(self) -> np.ndarray:
        """Return each row's 0-based rank within its query. Rows must already be sorted."""
        offsets = run_offsets(self.searches)
        return np.arange(len(self.ids)) - offsets[offsets_to_parent_indices(offsets)]

    def raise_floors(self, thresholds: np.ndarray, count: int) -> None:
        """Update `thresholds` in place with the lowest score of each query with `count` rows."""
        kth_results = self.take(self.places() == count - 1)
        thresholds[kth_results.searches] = kth_results.scores
