"""K-means clustering in exact integer arithmetic, so results do not depend on partitioning.

Each iteration broadcasts the centroids, assigns every vector to the nearest one using the threshold
algorithm, and computes per-cluster partial sums in each task. Only the partial sums are shuffled,
so skewed cluster sizes are not a problem.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.arrays import to_binary, from_binary
from oddsmill.llm.tasks import Columns, map_partitions
from oddsmill.llm.threshold_search import CentroidLists
from oddsmill.llm.vectors import (
    matrix_to_lists,
    select_finite_vectors,
    lists_to_matrix,
    quantize,
)
from oddsmill.runtime.scratch import materialize

CLUSTERS, ROUNDS, SCALE = 40, 5, 256

_MEMBERS_SCHEMA = "vec_id long, cluster int, distance long"


class Clustering(NamedTuple):
    members: DataFrame
    """Each ``vec_id`` with its ``cluster`` and its squared ``distance`` from the centroid."""
    clusters: DataFrame
    """Each ``cluster`` with its ``centroid``, ``size`` and ``inertia`` (total squared distance)."""


def cluster_vectors(
    embeddings: DataFrame,
    dimensions: int,
    *,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = 0,
    scale: float = SCALE,
) -> Clustering:
    """Cluster vectors of length `dimensions`, quantizing each component x to ``floor(scale * x)``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>`` and
    numbered from 0 in that order; with fewer vectors than `clusters` there are fewer centroids.
    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster ID,
    and updates each centroid to the floored mean of its vectors. Empty clusters keep their
    centroid. A final assignment pass follows the last iteration.

    Rows are filtered as described in `oddsmill.llm.vectors`. Raises if distances overflow 64 bits.
    """
    spark = embeddings.sparkSession
    vectors = materialize(_pack_vectors(embeddings, dimensions, scale))
    sampled = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), "vec_id"), 256)).limit(
        clusters
    )
    centroids = _unpack_vectors(sampled.toArrow(), dimensions)
    for _ in range(rounds):
        previous_centroids = centroids
        centroids = _update_centroids(vectors, centroids)
        if np.array_equal(previous_centroids, centroids):
            break

    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    members = materialize(_assign_to_centroids(vectors, centroids, cluster_ids))
    cluster_stats = members.groupBy("cluster").agg(
        F.expr("count(*) size"), F.expr("sum(distance) inertia")
    )
    centroids_df = spark.createDataFrame(
        pa.table({"cluster": cluster_ids, "centroid": matrix_to_lists(centroids)})
    )
    return Clustering(
        members, centroids_df.join(cluster_stats, "cluster", "left").fillna(0)
    )


def assign_to_clusters(
    embeddings: DataFrame, clusters: DataFrame, scale: float = SCALE
) -> DataFrame:
    """Assign new vectors to `clusters` fitted at the same `scale`, returning ``members`` rows.

    Centroids are not updated and, as during fitting, must be small enough to broadcast. `clusters`
    may be a subset of the fitted clusters. Vectors whose dimension differs from the centroids' are
    skipped, and the result is empty if there are no clusters.
    """
    centroid_table = (
        clusters.select("cluster", "centroid").dropna().toArrow().sort_by("cluster")
    )
    if not centroid_table.num_rows:
        return embeddings.sparkSession.createDataFrame([], _MEMBERS_SCHEMA)
    centroids = lists_to_matrix(centroid_table["centroid"])
    vectors = _pack_vectors(embeddings, centroids.shape[1], scale)
    return _assign_to_centroids(
        vectors, centroids, centroid_table["cluster"].to_numpy()
    )


def _pack_vectors(embeddings: DataFrame, dimensions: int, scale: float) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            values = (
                quantize(lists_to_matrix(batch["vector"]), scale).astype("<i4").ravel()
            )
            offsets = np.arange(batch.num_rows + 1) * dimensions
            yield {"vec_id": batch["vec_id"], "values": to_binary(values, offsets)}

    valid_vectors = select_finite_vectors(
        embeddings, where=f"size(vector) = {dimensions}"
    )
    return map_partitions(valid_vectors, pack, "vec_id long, values binary")


def _assign_to_centroids(
    vectors: DataFrame, centroids: np.ndarray, cluster_ids: np.ndarray
) -> DataFrame:
    broadcast_index = vectors.sparkSession.sparkContext.broadcast(
        CentroidLists(centroids)
    )
    dimensions = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            nearest = broadcast_index.value.nearest(_unpack_vectors(batch, dimensions))
            assignments = cluster_ids[nearest.clusters]
            yield {
                "vec_id": batch["vec_id"],
                "cluster": assignments,
                "distance": nearest.distances,
            }

    return map_partitions(vectors, assign, _MEMBERS_SCHEMA)


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    broadcast_index = vectors.sparkSession.sparkContext.broadcast(
        CentroidLists(centroids)
    )
    num_clusters, dimensions = centroids.shape

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((num_clusters, dimensions), np.int64)
        sizes = np.zeros(num_clusters, np.int64)
        for batch in batches:
            values = _unpack_vectors(batch, dimensions)
            assignments = broadcast_index.value.nearest(values).clusters
            np.add.at(sums, assignments, values)
            sizes += np.bincount(assignments, minlength=num_clusters)
        non_empty = np.flatnonzero(sizes)
        yield {
            "cluster": non_empty,
            "size": sizes[non_empty],
            "sums": matrix_to_lists(sums[non_empty]),
        }

    means = (
        map_partitions(
            vectors.select("values"),
            compute_partial_sums,
            "cluster int, size long, sums array<long>",
        )
        .selectExpr("cluster", "size", "posexplode(sums) AS (dimension, total)")
        .groupBy("cluster", "dimension")
        .agg(
            F.expr("sum(CAST(total AS DECIMAL(20, 0))) AS total"),
            F.sum("size").alias("size"),
        )
        .selectExpr("cluster", "dimension", "(total - pmod(total, size)) DIV size")
        .toArrow()
    )
    broadcast_index.unpersist()
    cluster_ids, dimension_indices, values = (
        column.to_numpy() for column in means.columns
    )
    updated_centroids = centroids.copy()
    updated_centroids[cluster_ids, dimension_indices] = values
    return updated_centroids


def _unpack_vectors(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return (
        from_binary(rows["values"], "<i4")[0].reshape(-1, dimensions).astype(np.int64)
    )
