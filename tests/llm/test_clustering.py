"""Test the threshold algorithm and clustering against brute-force distance computation."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from oddsmill.llm.clustering import assign_to_clusters, cluster_vectors
from oddsmill.llm.documents import read_table
from oddsmill.llm.queries import embedding_clusters
from oddsmill.llm.threshold_search import CentroidLists
from tests.building import create_df
from tests.comparing import rows
from tests.llm.embeddings import (
    create_embeddings_df,
    make_edge_case_rows,
    reference_kmeans,
    generate_clustered_rows,
)


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 5), st.integers(1, 12), st.sampled_from([2, 10**8]))
def test_search_finds_nearest_centroid_with_lowest_id(data, dim, n_centroids, bound):
    centroids, vectors = (
        data.draw(arrays(np.int64, (size, dim), elements=st.integers(-bound, bound)))
        for size in (n_centroids, 20)
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    result = CentroidLists(centroids).nearest(vectors)
    assert np.array_equal(result.clusters, distances.argmin(axis=1))
    assert np.array_equal(result.distances, distances.min(axis=1))


def test_search_continues_on_tie_and_stops_past_threshold():
    result = CentroidLists(np.array([[1], [-1], [2], [-3]])).nearest(np.array([[0]]))
    assert (result.clusters[0], result.met[0]) == (0, 2)


def test_search_prunes_most_centroids():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (500, 4))
    result = CentroidLists(centroids).nearest(
        centroids + rng.integers(-9, 9, centroids.shape)
    )
    assert np.array_equal(result.clusters, np.arange(500)) and result.met.mean() < 25


@pytest.mark.parametrize(("count", "clusters"), [(300, 7), (3, 40)])
def test_clusters_match_brute_force_including_edge_cases(
    spark, like_a_cluster, count, clusters
):
    base_rows = generate_clustered_rows(2, count, 6)
    input_rows = base_rows + make_edge_case_rows(base_rows)
    result = cluster_vectors(
        create_embeddings_df(spark, input_rows), 6, clusters=clusters, seed=5
    )
    members, centroids = reference_kmeans(input_rows, 6, clusters, seed=5)
    assert rows(result.members) == members
    sizes = Counter(cluster for _, cluster, _ in members)
    assert rows(result.clusters, "cluster", "centroid", "size") == [
        (cluster, centroid, sizes[cluster])
        for cluster, centroid in enumerate(centroids)
    ]


def test_assignment_uses_provided_cluster_ids(spark):
    base_rows = generate_clustered_rows(3, 200, 6)
    input_rows = base_rows + make_edge_case_rows(base_rows)
    members, centroids = reference_kmeans(input_rows, 6, 5, seed=0)
    # Duplicate each centroid to force a tie for every vector.
    cluster_rows = [
        (10 * cluster + copy, centroid)
        for copy in (1, 0)
        for cluster, centroid in enumerate(centroids)
    ]
    clusters_df = create_df(
        spark, "cluster int, centroid array<long>", [*cluster_rows, (99, None)]
    )
    embeddings_df = create_embeddings_df(spark, input_rows)
    assert rows(assign_to_clusters(embeddings_df, clusters_df)) == [
        (vec_id, 10 * cluster, distance) for vec_id, cluster, distance in members
    ]
    assert rows(assign_to_clusters(embeddings_df, clusters_df.limit(0))) == []


def test_empty_input_returns_no_clusters(spark):
    assert [rows(df) for df in cluster_vectors(create_embeddings_df(spark, []), 6)] == [
        [],
        [],
    ]


def test_sample_table_clusters_and_digests_match_reference(spark, small_tables):
    input_rows = rows(
        read_table(spark, small_tables, "embeddings"), "vec_id", "embedding", "label"
    )
    members, centroids = reference_kmeans(input_rows, 64, 40, seed=2)
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    inertia = Counter()
    for _, cluster, distance in members:
        inertia[cluster] += distance
    assert rows(embedding_clusters(spark, small_tables)) == [
        (vec_id, cluster, distance, inertia[cluster], inertia.total(), digests[cluster])
        for vec_id, cluster, distance in members
    ]
