import random
from fractions import Fraction
from itertools import combinations

import pytest

from oddsmill.operators import similarity
from oddsmill.operators.similarity import find_similar_sets
from tests.building import create_df
from tests.comparing import rows


@pytest.mark.parametrize(
    ("min_jaccard", "min_shared", "min_size"),
    [
        (Fraction(1, 10), 5, 1),
        (Fraction(1, 2), 1, 5),
        (Fraction(1, 3), 1, 1),
        (Fraction(1), 1, 1),
    ],
)
def test_similar_pairs_match_brute_force(spark, min_jaccard, min_shared, min_size):
    rng = random.Random(8)
    member_weights = [1 / rank for rank in range(1, 1501)]
    sizes = rng.choices([1, 4, 8, 20, 60, 900], weights=[1, 4, 6, 4, 2, 1], k=150)
    sets = [set(rng.choices(range(1500), member_weights, k=size)) for size in sizes]
    sets += [
        {member for member in original if rng.random() < 0.8} for original in sets[:60]
    ]
    expected = [
        (id_a, id_b, len(set_a), len(set_b), overlap, overlap / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2)
        if (overlap := len(set_a & set_b))
        >= max(min_shared, min_jaccard * len(set_a | set_b))
        and min(len(set_a), len(set_b)) >= min_size
    ]
    memberships = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    input_df = create_df(
        spark, "s INT, m INT", [*memberships, *memberships[::3], (0, None), (None, 0)]
    )

    pairs_df = find_similar_sets(
        input_df,
        float(min_jaccard),
        min_shared=min_shared,
        min_size=min_size,
        block_sets=7,
    )
    assert expected and rows(pairs_df) == expected


def test_members_common_to_all_sets_add_no_shuffled_pairs(spark, monkeypatch):
    shuffled_counts = []
    generate_pairs = similarity._meetings

    def record_shuffled_count(*args):
        shuffled_counts.append(generate_pairs(*args).count())
        return generate_pairs(*args)

    monkeypatch.setattr(similarity, "_meetings", record_shuffled_count)
    # Each set has six members common to all sets and forty shared with just one adjacent set.
    sets = {
        n: [*range(-6, 0), *range(n // 2 * 40, n // 2 * 40 + 40)] for n in range(500)
    }
    input_df = create_df(
        spark, "s INT, m INT", [(n, m) for n, members in sets.items() for m in members]
    )
    assert find_similar_sets(input_df, 0.1, min_shared=5).count() == 250
    assert shuffled_counts[0] <= 250 * 40


@pytest.mark.parametrize("block_sets", [2, similarity.SETS_PER_BLOCK])
def test_large_sets_with_low_overlap_are_pruned_before_exact_comparison(
    spark, monkeypatch, block_sets
):
    candidate_counts = []
    count_shared = similarity._count_shared

    def record_candidate_count(candidates, entries):
        candidate_counts.append(candidates.count())
        return count_shared(candidates, entries)

    monkeypatch.setattr(similarity, "_count_shared", record_candidate_count)
    # Any two random sets share about eight members; the Jaccard threshold requires 73.
    rng = random.Random(9)
    sets = [rng.sample(range(20_000), 400) for _ in range(60)]
    sets.append(sets[0][:200])
    input_df = create_df(
        spark,
        "s INT, m INT",
        [(n, m) for n, members in enumerate(sets) for m in members],
    )
    pairs_df = find_similar_sets(input_df, 0.1, min_shared=5, block_sets=block_sets)
    assert rows(pairs_df) == [(0, 60, 400, 200, 200, 0.5)]
    assert candidate_counts == [1]
