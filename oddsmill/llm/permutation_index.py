"""Approximate nearest-neighbour search by inner product with a permutation index (Amato and Savino).

Vectors with similar directions rank the pivots in a similar order. Each vector is therefore
represented by its permutation prefix (its nearest pivots, in order), and each of those pivots'
inverted files gets a posting with the vector and the pivot's position in that prefix. A query reads
only the posting lists of its own nearest pivots, ranks the vectors by Spearman's footrule distance
between the two permutations, and reranks the top candidates by exact inner product.

A permutation does not capture magnitude. Each shard therefore holds vectors of similar norm and
contributes its own candidates, unless their norms are too small to improve on a query's current
results. The footrule rank of the true neighbours depends on the data, so the search depth is not
fixed: it is calibrated against brute-force search on a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.llm.arrays import lengths_to_offsets, concat_ranges
from oddsmill.llm.tasks import Columns
from oddsmill.llm.vector_shards import (
    SHARD_VALUES,
    Shard,
    ShardFiles,
    StoredShards,
    partition_vectors,
    rank_top_k,
)
from oddsmill.llm.vectors import (
    SearchResults,
    matrix_to_lists,
    select_finite_vectors,
    lists_to_matrix,
    pad_or_truncate,
)
from oddsmill.runtime.scratch import materialize

NEIGHBOURS, RECALL = 20, 0.97
# Number of rows sampled as pivots, and the length of each vector's permutation prefix.
PIVOTS, PREFIX = 2048, 64
# Maximum number of queries that are also run by brute force to measure recall.
RECALL_SAMPLE_QUERIES = 200

_BANDS_PER_DOUBLING = 4
_ROWS_PER_BATCH = 1024
# Error margins for a computed norm: relative for rounding, absolute for underflow.
_ROUNDING, _TINY = 1e-9, np.finfo(np.float64).tiny
_SHARD_ARRAY_TYPES = {
    "ids": "long",
    "values": "double",
    "starts": "long",
    "rows": "int",
    "places": "short",
}


class SearchDepth(NamedTuple):
    """The fraction of each shard to rerank, and the recall it achieved on the sampled queries."""

    share: float
    recall: float


def find_nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    count: int = NEIGHBOURS,
    target_recall: float = RECALL,
) -> DataFrame:
    """Index `embeddings` and search at the depth needed to reach `target_recall`.

    Returns the output of `StoredIndex.search` with an added ``measured_recall`` column.
    """
    index = PermutationIndex(embeddings)
    depth = index.depth_for(queries, count, target_recall)
    neighbours = index.search(queries, count, depth.share)
    return neighbours.withColumn("measured_recall", F.lit(depth.recall))


class StoredIndex:
    """A searchable index. Build one with `PermutationIndex`, or load one with `open_index`."""

    def __init__(self, pivots: Broadcast, shards: ShardFiles, shard_values: int):
        self._pivots = pivots
        self._shards = shards
        self._shard_values = shard_values

    def search(self, queries: DataFrame, count: int, share: float) -> DataFrame:
        """Find each query's top `count` rows in the fraction `share` of each shard nearest by footrule.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` (the double-precision inner
        product). Ties go to the smaller id. The row with the query's own id is excluded. A query
        gets fewer than `count` rows only if no more exist, and a `share` of 1 gives an exact search.
        """
        pivots = self._pivots

        def search_block(block: pa.Table, shards: Iterator[Shard]) -> Columns:
            results = _QueryBlock(block, pivots.value).best_in(shards, count, share)
            query_ids = block["vec_id"].take(results.searches)
            return {
                "query_id": query_ids,
                "vec_id": results.ids,
                "score": results.scores,
            }

        blocks = partition_vectors(_select_nonzero_vectors(queries), self._shard_values)
        candidates = self._shards.search(
            blocks, search_block, "query_id long, vec_id long, score double"
        )
        top_k = rank_top_k(candidates, ["query_id"], "score", "vec_id", count)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def depth_for(
        self,
        queries: DataFrame,
        count: int,
        target_recall: float,
        measured: int = RECALL_SAMPLE_QUERIES,
    ) -> SearchDepth:
        """Return the minimum depth reaching `target_recall` on up to `measured` queries sampled by id."""
        pivots = self._pivots

        def search_block_exact(block: pa.Table, shards: Iterator[Shard]) -> Columns:
            results, fractions = _QueryBlock(block, pivots.value).exact_in(
                shards, count
            )
            query_ids = block["vec_id"].take(results.searches)
            return {
                "query_id": query_ids,
                "vec_id": results.ids,
                "score": results.scores,
                "share": fractions,
            }

        sample = materialize(
            _select_nonzero_vectors(queries)
            .orderBy(F.xxhash64("vec_id"), "vec_id")
            .limit(measured)
        )
        schema = "query_id long, vec_id long, score double, share double"
        candidates = self._shards.search(
            partition_vectors(sample, self._shard_values), search_block_exact, schema
        )
        top_k = rank_top_k(candidates, ["query_id"], "score", "vec_id", count)
        required_fractions = np.sort(
            top_k.select("share").toArrow()["share"].to_numpy()
        )
        if not len(required_fractions):
            return SearchDepth(1.0, 1.0)
        fraction = required_fractions[
            max(math.ceil(target_recall * len(required_fractions)), 1) - 1
        ]
        return SearchDepth(
            float(fraction), float(np.mean(required_fractions <= fraction))
        )


class PermutationIndex(StoredIndex):
    """An index over an embedding table, with `pivots` rows sampled as pivots by a hash of the id.

    Zero vectors have no direction and are excluded, both as rows and as queries. Other rows are
    filtered as described in `oddsmill.llm.vectors`. Vectors with fewer dimensions are zero-padded.

    Pass a new `folder` on shared storage to persist the index for later sessions.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        pivots: int = PIVOTS,
        prefix: int = PREFIX,
        shard_values: int = SHARD_VALUES,
        folder: str | None = None,
    ):
        spark = embeddings.sparkSession
        norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
        band_expr = (
            f"coalesce(rint({_BANDS_PER_DOUBLING} * log2({norm_expr})), 0) + 0 AS band"
        )
        vectors = _select_nonzero_vectors(embeddings).selectExpr("*", band_expr)
        sample = _sample_vectors(vectors, pivots)
        broadcast_pivots = spark.sparkContext.broadcast(Pivots(sample, prefix))
        shards = StoredShards(
            partition_vectors(vectors, shard_values, ["band"]),
            lambda rows: build_inverted_files(
                rows["vec_id"], lists_to_matrix(rows["vector"]), broadcast_pivots.value
            ),
            _SHARD_ARRAY_TYPES,
            folder and f"{folder}/shards",
        )
        if folder:
            # Write the header last so that an interrupted build cannot be opened.
            sizes = {
                "prefix": [prefix],
                "shards": [shards.count],
                "shard_values": [shard_values],
            }
            header = {
                "pivots": pa.ListArray.from_arrays(
                    [0, len(sample)], matrix_to_lists(sample)
                ),
                **sizes,
            }
            spark.createDataFrame(pa.table(header)).write.parquet(f"{folder}/header")
        super().__init__(broadcast_pivots, shards, shard_values)


def open_index(spark: SparkSession, folder: str) -> StoredIndex:
    """Load the index that `PermutationIndex` saved to `folder`. The embeddings are not required."""
    header = spark.read.parquet(f"{folder}/header").first()
    pivots = spark.sparkContext.broadcast(
        Pivots(np.array(header.pivots), header.prefix)
    )
    shards = ShardFiles(spark.read.parquet(f"{folder}/shards"), header.shards)
    return StoredIndex(pivots, shards, header.shard_values)


class Pivots:
    """Reference directions for computing permutations. A prefix uses at most half of them."""

    def __init__(self, vectors: np.ndarray, prefix: int):
        self.directions = _normalize_vectors(vectors)
        self.prefix = max(1, min(prefix, len(vectors) // 2))

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        permutations = []
        for start in range(0, len(vectors), _ROWS_PER_BATCH):
            batch = _normalize_vectors(vectors[start : start + _ROWS_PER_BATCH])
            distances = (
                -pad_or_truncate(batch, self.directions.shape[1]) @ self.directions.T
            )
            pivot_indices = np.sort(
                np.argpartition(distances, self.prefix - 1)[:, : self.prefix]
            )
            order = np.argsort(
                np.take_along_axis(distances, pivot_indices, 1), kind="stable"
            )
            permutations.append(np.take_along_axis(pivot_indices, order, 1))
        return np.concatenate(permutations)


def build_inverted_files(
    ids: pa.ChunkedArray, vectors: np.ndarray, pivots: Pivots
) -> Shard:
    """Build each pivot's posting list: ``rows`` and prefix positions (``places``) at offset ``starts``."""
    pivot_indices = pivots.nearest(vectors).ravel()
    rows, positions = np.divmod(np.argsort(pivot_indices, kind="stable"), pivots.prefix)
    return {
        "ids": np.asarray(ids),
        "values": vectors,
        "starts": lengths_to_offsets(
            np.bincount(pivot_indices, minlength=len(pivots.directions))
        ),
        "rows": rows.astype(np.int32),
        "places": positions.astype(np.int16),
    }


def footrule_distances(shard: Shard, order: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule distance from a query's pivot `order` to each row of a shard.

    A pivot missing from a vector's prefix is ranked just after the prefix. Disjoint prefixes are
    therefore a fixed distance apart, and each shared pivot reduces that distance.
    """
    prefix = len(order)
    starts = shard["starts"][order]
    lengths = shard["starts"][order + 1] - starts
    postings = concat_ranges(starts, lengths)
    max_positions = np.maximum(
        shard["places"][postings], np.repeat(np.arange(prefix), lengths)
    )
    reductions = np.bincount(
        shard["rows"][postings], prefix - max_positions, len(shard["ids"])
    )
    return prefix * (prefix + 1) - 2 * reductions.astype(np.int64)


class _QueryBlock:
    """A block of query vectors of the same dimension, with their pivot permutations."""

    def __init__(self, rows: pa.Table, pivots: Pivots):
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = lists_to_matrix(rows["vector"])
        self._orders, self._lengths = pivots.nearest(self._vectors), _norm_upper_bounds(
            self._vectors
        )

    def best_in(
        self, shards: Iterator[Shard], count: int, share: float
    ) -> SearchResults:
        top_k = SearchResults.nothing(np.float64)
        min_scores = np.full(len(self._ids), -np.inf)
        for shard in shards:
            size, shard_results = len(shard["ids"]), []
            # Take at least `count` + 1 candidates, as the query's own row may be among them.
            depth = min(max(math.ceil(share * size), count + 1), size)
            # Prune by Cauchy-Schwarz: an inner product cannot exceed the product of the norms.
            max_norm = _norm_upper_bounds(shard["values"].reshape(size, -1)).max()
            for query in np.flatnonzero(self._lengths * max_norm + _TINY >= min_scores):
                candidates = np.argpartition(self._standing(shard, query), depth - 1)[
                    :depth
                ]
                shard_results.append(
                    self._rerank(shard, query, candidates, count, min_scores[query])
                )
            top_k = top_k.best_with(shard_results, count)
            top_k.raise_floors(min_scores, count)
        return top_k

    def exact_in(
        self, shards: Iterator[Shard], count: int
    ) -> tuple[SearchResults, list[float]]:
        """Return the exact neighbours and, for each, the fraction of its shard to rerank to find it."""
        top_k, fractions = SearchResults.nothing(np.float64), {}
        for shard in shards:
            all_rows = np.arange(len(shard["ids"]))
            shard_results = []
            for query in range(len(self._ids)):
                sort_keys = self._standing(shard, query)
                shard_results.append(
                    results := self._rerank(shard, query, all_rows, count, -np.inf)
                )
                neighbour_keys = sort_keys[np.searchsorted(shard["ids"], results.ids)]
                required_fractions = (
                    np.searchsorted(np.sort(sort_keys), neighbour_keys) + 1
                ) / len(all_rows)
                fractions |= {
                    (query, vec_id): fraction
                    for vec_id, fraction in zip(results.ids, required_fractions)
                }
            top_k = top_k.best_with(shard_results, count)
            fractions = {
                pair: fractions[pair] for pair in zip(top_k.searches, top_k.ids)
            }
        return top_k, list(fractions.values())

    def _standing(self, shard: Shard, query: int) -> np.ndarray:
        """Return sort keys that order a shard's rows by footrule distance, then by id."""
        size = len(shard["ids"])
        return footrule_distances(shard, self._orders[query]) * size + np.arange(size)

    def _rerank(
        self, shard: Shard, query: int, rows: np.ndarray, count: int, min_score: float
    ) -> SearchResults:
        vectors = shard["values"].reshape(len(shard["ids"]), -1)
        (query_vector,) = pad_or_truncate(
            self._vectors[query : query + 1], vectors.shape[1]
        )
        # Unlike a matrix product, einsum sums in a fixed order, so identical vectors tie exactly.
        ids = shard["ids"][rows]
        scores = np.einsum("ij,j->i", vectors[rows], query_vector)
        selected = np.flatnonzero((scores >= min_score) & (ids != self._ids[query]))
        if len(selected) > count:
            selected = selected[
                scores[selected] >= np.partition(scores[selected], -count)[-count]
            ]
            selected = selected[np.lexsort((ids[selected], -scores[selected]))[:count]]
        return SearchResults(
            np.full(len(selected), query), ids[selected], scores[selected]
        )


def _select_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return select_finite_vectors(embeddings, where="exists(vector, x -> x != 0)")


def _sample_vectors(vectors: DataFrame, count: int) -> np.ndarray:
    """Sample up to `count` vectors, padded or truncated to their median dimension."""
    sample = (
        vectors.orderBy(F.hash("vec_id"), "vec_id")
        .limit(count)
        .select("vector")
        .toArrow()
    )
    rows = [np.asarray(vector.values)[None] for vector in sample["vector"]] or [
        np.ones((1, 1))
    ]
    median_dim = sorted(row.shape[1] for row in rows)[len(rows) // 2]
    # Deduplicate, since identical vectors would produce the same pivot.
    return np.unique(
        np.concatenate([pad_or_truncate(row, median_dim) for row in rows]), axis=0
    )


def _norm_upper_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return a tight upper bound on each vector's L2 norm. All vectors must be nonzero."""
    max_abs = np.abs(vectors).max(axis=1)
    return (
        max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1) * (1 + _ROUNDING)
        + _TINY
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors as float32. Scaling first avoids overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
