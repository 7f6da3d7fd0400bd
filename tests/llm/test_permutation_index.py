"""Test the permutation index against reference footrule distances and brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from oddsmill.llm import permutation_index
from oddsmill.llm.documents import read_table
from oddsmill.llm.permutation_index import (
    PermutationIndex,
    Pivots,
    footrule_distances,
    build_inverted_files,
    find_nearest_neighbours,
    open_index,
)
from oddsmill.llm.queries import embedding_neighbours
from oddsmill.llm.vectors import matrix_to_lists
from tests.comparing import rows
from tests.llm.embeddings import (
    create_embeddings_df,
    make_edge_case_rows,
    reference_neighbours,
    generate_clustered_rows,
)

RESULT_COLUMNS = "query_id", "rank", "vec_id", "score"


def recall(actual, expected):
    pairs = {(row[0], row[2]) for row in actual}
    return np.mean([(row[0], row[2]) in pairs for row in expected])


def test_inverted_file_footrule_distances_match_reference():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 8))
    vectors = rng.normal(size=(200, 8))
    pivots = Pivots(points, 6)
    permutations = np.argsort(
        -vectors @ (points / np.linalg.norm(points, axis=1)[:, None]).T
    )
    assert np.array_equal(pivots.nearest(vectors), permutations[:, :6])
    ranks = np.minimum(np.argsort(permutations), 6)
    shard = build_inverted_files(np.arange(200), vectors, pivots)
    for query in range(5):
        expected = np.abs(ranks - ranks[query]).sum(axis=1)
        assert np.array_equal(
            footrule_distances(shard, permutations[query, :6]), expected
        )


def test_full_reranking_matches_brute_force_including_edge_cases(spark, like_a_cluster):
    input_rows = generate_clustered_rows(2, 150, 8)
    input_rows += make_edge_case_rows(input_rows)
    embeddings_df = create_embeddings_df(spark, input_rows)
    index = PermutationIndex(embeddings_df, pivots=16, shard_values=1000)
    actual = rows(
        index.search(embeddings_df.filter("vec_id % 10 = 0"), 20, share=1.0),
        *RESULT_COLUMNS
    )
    expected = reference_neighbours(input_rows, 10, 20)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_footrule_ranks_neighbours_first_regardless_of_norm(spark):
    input_rows = [
        (vec_id, [x * 2.0 ** (vec_id % 3) for x in vector], label)
        for vec_id, vector, label in generate_clustered_rows(
            3, 3000, 16, groups=30, spread=0.5
        )
    ]
    embeddings_df = create_embeddings_df(spark, input_rows)
    index = PermutationIndex(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    depth = index.depth_for(queries_df, 10, 0.97, measured=50)
    assert depth.share < 0.2 and depth.recall >= 0.97
    actual = rows(index.search(queries_df, 10, depth.share), *RESULT_COLUMNS)
    assert (
        len(actual) == 1500
        and recall(actual, reference_neighbours(input_rows, 20, 10)) > 0.93
    )


def test_duplicate_vectors_break_ties_by_lowest_id_at_any_depth(spark):
    input_rows = generate_clustered_rows(4, 600, 8)
    input_rows = [
        (vec_id, [3.0] * 8, 0) if vec_id % 3 == 0 else input_rows[vec_id]
        for vec_id in range(600)
    ]
    embeddings_df = create_embeddings_df(spark, input_rows)
    index = PermutationIndex(embeddings_df, pivots=64, shard_values=2000)
    result_df = index.search(embeddings_df.filter("vec_id = 6"), 5, share=0.01)
    assert rows(result_df, "rank", "vec_id") == list(enumerate([0, 3, 9, 12, 15], 1))


def test_reloaded_index_returns_same_results(spark, tmp_path):
    input_rows = generate_clustered_rows(6, 400, 8)
    index_dir = str(tmp_path / "an index")
    embeddings_df = create_embeddings_df(spark, input_rows)
    original_index = PermutationIndex(
        embeddings_df, pivots=32, prefix=5, shard_values=4000, folder=index_dir
    )
    original_rows, reloaded_rows = (
        rows(index.search(embeddings_df.filter("vec_id % 20 = 0"), 5, share=0.05))
        for index in (original_index, open_index(spark, index_dir))
    )
    assert (
        original_rows == reloaded_rows
        and 0.5 < recall(reloaded_rows, reference_neighbours(input_rows, 20, 5)) < 1
    )


@pytest.mark.parametrize("unit", [1.0, 1e-200])
def test_low_norm_shards_are_pruned_without_recall_loss(monkeypatch, unit):
    rng, scanned_shards = np.random.default_rng(7), []
    queries = rng.normal(size=(10, 4)) / unit
    pivots = Pivots(rng.normal(size=(16, 4)), 4)
    directions = rng.normal(size=(300, 4))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    # The last shard ties with the first on score and has lower ids.
    vectors = np.concatenate([unit * norm * directions for norm in (1, 0.5, 0.25, 1)])
    ids = np.arange(1200)[::-1].reshape(4, -1)[:, ::-1]
    shards = [
        build_inverted_files(*shard, pivots) for shard in zip(ids, np.split(vectors, 4))
    ]

    def spy_footrule_distances(shard, order):
        scanned_shards.append(shard["ids"][0])
        return footrule_distances(shard, order)

    monkeypatch.setattr(permutation_index, "footrule_distances", spy_footrule_distances)
    block = pa.table({"vec_id": -1 - np.arange(10), "vector": matrix_to_lists(queries)})
    result = permutation_index._QueryBlock(block, pivots).best_in(
        iter(shards), 5, share=1.0
    )
    scores = (queries[:, None] * vectors).sum(axis=2)
    expected = [
        ids.ravel()[np.lexsort((ids.ravel(), -query_scores))[:5]]
        for query_scores in scores
    ]
    assert np.array_equal(result.ids.reshape(10, 5), expected) and set(
        scanned_shards
    ) == {0, 900}


@pytest.mark.parametrize("count", [0, 1, 3])
def test_small_input_returns_all_other_rows_as_neighbours(spark, count):
    input_rows = generate_clustered_rows(5, count, 4)
    embeddings_df = create_embeddings_df(spark, input_rows)
    actual = rows(
        find_nearest_neighbours(embeddings_df, embeddings_df), *RESULT_COLUMNS[:3]
    )
    assert actual == [row[:3] for row in reference_neighbours(input_rows, 1, 20)]


def test_recall_on_sample_table(spark, large_tables):
    input_rows = rows(
        read_table(spark, large_tables, "embeddings"), "vec_id", "embedding", "label"
    )
    actual = rows(embedding_neighbours(spark, large_tables))
    expected = reference_neighbours(input_rows, 20, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert (
        recall(actual, expected) == pytest.approx(actual[0][-1], abs=0.01)
        and actual[0][-1] >= 0.97
    )
