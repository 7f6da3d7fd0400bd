import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from oddsmill.llm import jaccard_join, rare_first
from oddsmill.llm.arrays import from_binary, lengths_to_offsets
from oddsmill.llm.documents import select_texts
from oddsmill.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from oddsmill.llm.overlap import SimilarityThreshold, Tile
from oddsmill.llm.rare_first import build_rare_first_sets
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text


def shingle_set(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets, similarity):
    threshold = Fraction(str(similarity))
    pairs = combinations(sorted(shingle_sets.items()), 2)
    return [
        (a, b, len(x & y))
        for (a, x), (b, y) in pairs
        if x and len(x & y) >= threshold * len(x | y)
    ]


def generate_near_duplicate_corpus(seed):
    """Generate texts by repeated edits over a small vocabulary, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(25)]
    word_lists = [
        rng.choices(vocabulary, k=rng.choice([2, 8, 20, 60])) for _ in range(12)
    ]
    while len(word_lists) < 260:
        words = list(rng.choice(word_lists))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        word_lists.append(words)
    texts = [
        rng.choice([str.upper, str])(rng.choice(" \n").join(words))
        for words in word_lists
    ]
    texts += EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize(("width", "similarity"), [(1, 0.7), (4, 0.85)])
def test_similar_pairs_match_brute_force(spark, width, similarity):
    corpus = generate_near_duplicate_corpus(width)
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in corpus.items()}
    min_doc_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
    }
    pairs_df, members_df = similar_pairs(
        create_documents_df(spark, corpus.items()), width, similarity, block_sets=9
    )
    expected = find_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_doc_ids.items()}, similarity
    )
    assert (
        len(expected) > 10
        and rows(pairs_df, "doc_id", "other_id", "n_shared") == expected
    )
    assert rows(members_df) == sorted(
        (doc_id, len(shingles), min_doc_ids[shingles] if shingles else doc_id)
        for doc_id, shingles in shingle_sets.items()
    )


@pytest.mark.parametrize(
    ("width", "similarity", "block_sets"), [(1, 0.8, 3), (2, 0.6, 16)]
)
def test_near_duplicate_groups_match_brute_force(spark, width, similarity, block_sets):
    corpus = generate_near_duplicate_corpus(block_sets)
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in corpus.items()}
    groups = {doc_id: {doc_id} for doc_id in corpus}
    for left_id, right_id, _ in find_similar_pairs(shingle_sets, similarity):
        merged = groups[left_id] | groups[right_id]
        groups.update(dict.fromkeys(merged, merged))
    result_df = near_duplicate_groups(
        create_documents_df(spark, corpus.items()), width, similarity, block_sets
    )
    assert rows(result_df) == sorted(
        (n, len(shingle_sets[n]), min(groups[n])) for n in corpus
    )


def test_large_near_duplicate_group_takes_linear_work(spark, monkeypatch):
    probe_counts = []
    original_links = jaccard_join._BlockJoin.links

    def spy_links(join, asked, spanning):
        probe_counts.append(asked.count())
        return original_links(join, asked, spanning)

    monkeypatch.setattr(jaccard_join._BlockJoin, "links", spy_links)
    text = generate_text(random.Random(13), 100)
    near_duplicates_df = create_documents_df(
        spark, [(n, f"{text} {n}") for n in range(3000)]
    )
    assert set(
        rows(near_duplicate_groups(near_duplicates_df, block_sets=30), "component_id")
    ) == {(0,)}
    assert sum(probe_counts) < 4 * 3000


def test_postings_are_packed_and_deduplicated(spark, monkeypatch):
    first_hop_stats = []
    original_delivered = rare_first._PostingRouter.delivered

    def spy_delivered(router, postings):
        first_hop_stats.append(
            postings.selectExpr("count(*)", "sum(length(grams)) / 8").first()
        )
        return original_delivered(router, postings)

    monkeypatch.setattr(rare_first._PostingRouter, "delivered", spy_delivered)
    monkeypatch.setattr(rare_first, "ROUTES", 16)
    monkeypatch.setattr(rare_first, "_MOST_TASKS", 4)
    text = " ".join(map(str, range(1000)))
    duplicates_df = select_texts(
        create_documents_df(spark, [(doc_id, text) for doc_id in range(30)])
    )
    build_rare_first_sets(
        duplicates_df, 1, SimilarityThreshold.of(0.8), bucket_shingles=120
    )
    assert tuple(first_hop_stats[0]) == (16, 1000)


@pytest.mark.parametrize(("terabytes", "hops"), [(0.02, 1), (1, 2), (100, 2)])
def test_rows_and_bytes_per_posting_stay_bounded_at_scale(terabytes, hops):
    """Check packing of one input slice on the first hop and one route's full buffer on the last."""
    bytes_per_word, rng = 6, np.random.default_rng(1)
    n_buckets = int(terabytes * 1e12 / bytes_per_word / rare_first.SHINGLES_PER_BUCKET)
    router = rare_first._PostingRouter(
        n_buckets, lambda _ids, shingles: shingles.view(np.int64)
    )
    slice_shingles = rng.integers(
        1 << 62, size=rare_first._SLICE_BYTES // bytes_per_word
    )
    buffered_shingles = rng.integers(
        min(n_buckets, rare_first.ROUTES), size=rare_first._POOLED_BYTES // 16
    )
    for hop, shingles in [
        (0, slice_shingles),
        (hops - 1, buffered_shingles + 7 * n_buckets),
    ]:
        packed = router.packed(np.arange(len(shingles)), shingles.view(np.uint64), hop)
        assert len(packed["bucket"]) < len(shingles) / 80
        assert packed["doc_ids"].nbytes + packed["grams"].nbytes < 16.2 * len(shingles)
    unpacked, offsets = from_binary(packed["grams"], "<i8")
    assert np.array_equal(np.sort(unpacked), np.sort(shingles))
    assert np.array_equal(
        np.repeat(packed["bucket"], np.diff(offsets)), unpacked % n_buckets
    )


@pytest.mark.parametrize(("most_tasks", "routes"), [(3, 3), (100, 100)])
def test_sets_are_independent_of_bucket_count(spark, monkeypatch, most_tasks, routes):
    monkeypatch.setattr(rare_first, "ROUTES", routes)
    monkeypatch.setattr(rare_first, "_MOST_TASKS", most_tasks)
    texts_df = select_texts(
        create_documents_df(spark, generate_near_duplicate_corpus(0).items())
    ).coalesce(1)
    single_bucket_df, multi_bucket_df = (
        build_rare_first_sets(texts_df, 2, SimilarityThreshold.of(0.5), size).sets
        for size in (10**6, 300)
    )
    assert len(rows(single_bucket_df)) > 100 and rows(single_bucket_df) == rows(
        multi_bucket_df
    )


def test_each_filter_prunes_its_target_candidate():
    probe = list(range(100, 140, 2))
    sets_by_filter = {
        "prefix": probe[5:] + [200, 201, 202, 203, 204],
        "length": probe[:15],
        "position": probe[4:] + [200, 201, 202, 203],
        "suffix": probe[:2] + list(range(200, 218)),
        "verification": probe[:2] + [shingle + 1 for shingle in probe[2:]],
        "none": probe[:18] + [200, 201],
    }
    shingle_sets = [*sets_by_filter.values(), probe]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    tile = Tile(
        np.concatenate(shingle_sets),
        lengths_to_offsets(sizes),
        sizes,
        SimilarityThreshold.of(0.8),
    )
    candidates = tile.candidates(6, np.arange(7) < 6)
    assert [list(sets_by_filter)[i] for i in candidates] == ["verification", "none"]
    assert list(tile.verified(6, iter(candidates))) == [(5, 18)]


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(random.Random(14), 400_000)
    expected_rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "A  b"),
        (3, None),
        (4, None),
        (5, "z"),
        (7, long_text),
    ]
    duplicate_rows = [
        (1, "A  b"),
        (2, "a\nb"),
        (5, "y"),
        (6, "z"),
        (8, "New start " + long_text[30:]),
    ]
    docs_df = create_documents_df(spark, expected_rows + duplicate_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and rows(deduplicated_df, "doc_id", "text") == expected_rows
    )
