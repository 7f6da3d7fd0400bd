"""Test segment bounds against exact dot products and hard negative mining against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException

from oddsmill.definitions import definition
from oddsmill.llm.hard_negatives import RangeSearch, mine_hard_negatives
from oddsmill.llm.queries import embedding_triplets
from oddsmill.llm.segment_bounds import levels_for
from oddsmill.llm.vectors import quantize
from tests.comparing import assert_results_equal, rows, sql_result
from tests.llm.embeddings import (
    create_embeddings_df,
    make_edge_case_rows,
    reference_triplets,
    generate_clustered_rows,
)


@settings(deadline=None)
@given(
    st.integers(1, 70).flatmap(
        lambda dim: arrays(np.int64, (6, dim), elements=st.integers(-(10**8), 10**8))
    )
)
def test_every_level_bounds_the_exact_dot_product(vectors):
    levels = levels_for(vectors.shape[1])
    exact = vectors @ vectors.T
    summaries = levels.summarize(vectors)
    for level in range(len(levels)):
        lower, upper = levels.bounds(level, summaries, summaries)
        assert (lower <= exact).all() and (exact <= upper).all()


def test_bounds_tighten_at_each_level():
    vectors = np.random.default_rng(1).integers(-50, 50, (40, 64))
    levels = levels_for(64)
    summaries = levels.summarize(vectors)
    bounds = [
        levels.bounds(level, summaries, summaries) for level in range(len(levels))
    ]
    widths = [float((upper - lower).mean()) for lower, upper in bounds]
    assert len(widths) == 4 and widths == sorted(widths, reverse=True)


def test_bounds_prune_most_pairs_before_exact_scoring():
    ids, vectors, labels = map(
        np.array, zip(*generate_clustered_rows(2, 8000, 32, groups=20, spread=0.3))
    )
    quantized = quantize(vectors, 256)
    summaries = levels_for(32).summarize(quantized)._asdict()
    score_ranges = [[{"tag": 0, "low": 20_000, "high": 60_000}]] * 20
    anchors = {
        "vec_id": ids[:20],
        "label": labels[:20],
        "vector": list(vectors[:20]),
        "ranges": score_ranges,
    }
    search = RangeSearch(pa.table(anchors), 256, same_label=False, count=10)
    search.scan({"ids": ids, "labels": labels, "values": quantized, **summaries})
    assert (
        len(search.result()["vec_id"]) > 100 and search.pairs_scored < 0.4 * 20 * 8000
    )


def test_mining_matches_brute_force_including_edge_cases(spark, like_a_cluster):
    base_rows = generate_clustered_rows(3, 400, 13)
    input_rows = [
        *base_rows,
        *make_edge_case_rows(base_rows),
        (-1000, base_rows[5][1], 99),
    ]
    embeddings_df = create_embeddings_df(spark, input_rows)
    result_df = mine_hard_negatives(
        embeddings_df.filter("vec_id % 10 = 0"), embeddings_df, shard_values=1000
    )
    assert rows(result_df) == reference_triplets(input_rows, 10)


def test_score_range_is_inclusive_and_ties_break_by_lowest_id(spark):
    scores = {
        1: (100, 0),
        2: (-5, 0),
        3: (91, 1),
        4: (90, 1),
        5: (30, 1),
        6: (30, 2),
        7: (29, 1),
    }
    input_rows = [
        (0, [1 / 256], 0),
        *((n, [x / 256], label) for n, (x, label) in scores.items()),
    ]
    embeddings_df = create_embeddings_df(spark, input_rows)
    assert rows(
        mine_hard_negatives(embeddings_df.filter("vec_id = 0"), embeddings_df)
    ) == [
        (0, 1, 1, 4, 100, 90),
        (0, 1, 2, 5, 100, 30),
        (0, 1, 3, 6, 100, 30),
    ]


def test_empty_input_returns_no_triplets(spark):
    assert (
        rows(
            mine_hard_negatives(
                create_embeddings_df(spark, []), create_embeddings_df(spark, [])
            )
        )
        == []
    )


def test_score_overflow_raises(spark):
    embeddings_df = create_embeddings_df(spark, [(0, [1e30], 0)])
    with pytest.raises(PythonException, match="too long for 64-bit"):
        mine_hard_negatives(embeddings_df, embeddings_df)


def test_triplets_match_sql_definition(spark, large_tables):
    expected = sql_result(large_tables, definition("embedding_triplets"))
    assert_results_equal(embedding_triplets(spark, large_tables), expected)
