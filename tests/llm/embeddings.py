"""Small test embedding tables and reference implementations of the vector operators."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "vector width part parts band stripe ranges values score rank cluster row tag"
)

EmbeddingRow = tuple[int | None, list[float | None] | None, int | None]


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[EmbeddingRow]
) -> DataFrame:
    df = create_df(spark, "vec_id long, embedding array<float>, label int", rows)
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS.split())
    ).repartition(3)


def generate_clustered_rows(
    seed: int, count: int, dim: int, groups: int = 4, spread: float = 1.0
) -> list[EmbeddingRow]:
    """Generate vectors around random centroids, labelled by cluster, with exact float32 values."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(groups, size=count)
    vectors = rng.normal(size=(groups, dim))[labels] + spread * rng.normal(
        size=(count, dim)
    )
    vectors = (vectors / dim**0.5).astype(np.float32)
    return list(zip(range(count), vectors.tolist(), labels.tolist()))


def make_edge_case_rows(base_rows: list[EmbeddingRow]) -> list[EmbeddingRow]:
    """Build rows with invalid vectors, mismatched dimensions, and duplicate vectors, rows and ids."""
    vector = base_rows[0][1]
    invalid_vectors = [None, [], [0.0] * len(vector), vector[:3], [*vector, 0.5, -0.25]]
    invalid_vectors += [
        [value, *vector[1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        *(
            (-10 * i, invalid_vector, 0)
            for i, invalid_vector in enumerate(invalid_vectors, 1)
        ),
        *((10**12 + i, vector, i % 2) for i in range(30)),
        (None, vector, 0),
        (-7, vector, None),
        base_rows[1],
        (base_rows[2][0], [1.0] * len(vector), 1),
    ]


def get_valid_vectors(
    rows: Iterable[EmbeddingRow],
) -> dict[int, tuple[list[float], int | None]]:
    valid = {}
    for vec_id, vector, label in rows:
        if (
            vec_id is None
            or vector is None
            or not all(x is not None and math.isfinite(x) for x in vector)
        ):
            continue
        if vec_id not in valid or vector > valid[vec_id][0]:
            valid[vec_id] = vector, label
    return valid


def reference_neighbours(
    rows: list[EmbeddingRow], query_modulus: int, count: int
) -> list[tuple]:
    valid = get_valid_vectors(row for row in rows if any(row[1] or ()))
    result = []
    for query_id in sorted(vec_id for vec_id in valid if vec_id % query_modulus == 0):
        scored = sorted(
            (-math.fsum(x * y for x, y in zip(valid[query_id][0], vector)), vec_id)
            for vec_id, (vector, _) in valid.items()
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:count], 1)
        ]
    return result


def reference_triplets(rows: list[EmbeddingRow], anchor_modulus: int) -> list[tuple]:
    valid = get_valid_vectors(row for row in rows if row[2] is not None)
    quantized = {
        vec_id: [math.floor(256 * x) for x in valid[vec_id][0]] for vec_id in valid
    }
    result = []
    for anchor in (vec_id for vec_id in valid if vec_id % anchor_modulus == 0):
        scores = {
            vec_id: sum(x * y for x, y in zip(quantized[anchor], vector))
            for vec_id, vector in quantized.items()
        }
        candidates = sorted(
            valid.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        positives = {
            vec_id for vec_id in candidates if valid[vec_id][1] == valid[anchor][1]
        }
        for positive in [vec_id for vec_id in candidates if vec_id in positives][:5]:
            low, high = 30 * scores[positive], 90 * scores[positive]
            hard_negatives = [
                vec_id
                for vec_id in candidates
                if vec_id not in positives and low <= 100 * scores[vec_id] <= high
            ]
            result += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(hard_negatives[:10], 1)
            ]
    return sorted(result)


def reference_kmeans(
    rows: list[EmbeddingRow], dim: int, num_clusters: int, seed: int
) -> tuple[list, list]:
    """Run five k-means iterations and return (id, cluster, distance) rows and the centroids."""
    valid = get_valid_vectors(row for row in rows if len(row[1] or ()) == dim)
    ids = sorted(
        valid,
        key=lambda vec_id: hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest(),
    )
    vectors = np.array(
        [[math.floor(256 * x) for x in valid[vec_id][0]] for vec_id in ids]
    )
    centroids = vectors[:num_clusters].copy()
    for iterations_left in range(5, -1, -1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assignments = distances.argmin(axis=1)
        for cluster in set(assignments) if iterations_left else ():
            members = vectors[assignments == cluster]
            centroids[cluster] = members.sum(axis=0) // len(members)
    return (
        sorted(zip(ids, assignments.tolist(), distances.min(axis=1).tolist())),
        centroids.tolist(),
    )
