import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsmill.llm.packing import (
    best_two_fit,
    split_into_pieces,
    pack_documents,
    assign_pieces_to_sequences,
)
from oddsmill.llm.queries import PACKING_VOCABULARY
from oddsmill.llm.tokens import TOKEN_ID_DTYPE, load_vocabulary
from tests.building import create_df
from tests.comparing import to_records, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
)


def packed_lengths(lengths, capacity):
    bins = list(best_two_fit(np.array(lengths, np.int64), capacity))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    return [[lengths[item] for item in items] for items in bins]


def test_replaces_shortest_item_with_better_fitting_pair():
    # Greedy packing alone needs three bins: 5 + 4, 4 + 3 + 2, and 2.
    assert packed_lengths([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_packing_matches_exhaustive_pair_search(lengths):
    remaining, expected = sorted(lengths, reverse=True), []
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= 30:
                packed.append(length)
                remaining.remove(length)
        prefix_length = sum(packed[:-1])
        if pairs := [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= 30 - prefix_length
        ]:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, packed.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            packed += best_pair
        expected.append(packed)
    assert packed_lengths(lengths, 30) == expected


def test_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 10"):
        packed_lengths([11], 10)


def test_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(rng, rng.randrange(90)) for _ in range(80)),
    ]
    input_rows = [
        *enumerate(texts),
        (None, "no id"),
        *[(500, generate_text(rng, 5000))] * 2,
    ]
    vocabulary = load_vocabulary(spark, PACKING_VOCABULARY)
    expected = Counter()
    for doc_id, text in input_rows:
        token_ids = reference_token_ids(PACKING_VOCABULARY, text)
        expected.update(
            (doc_id, i // 64, *token_ids[i : i + 64])
            for i in range(0, len(token_ids), 64)
        )

    actual = Counter()
    for sequence in to_records(
        pack_documents(create_documents_df(spark, input_rows), vocabulary, capacity=64)
    ):
        token_ids, offset = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            offset += piece["length"]
            actual[
                (piece["doc_id"], piece["piece"], *token_ids[piece["offset"] : offset])
            ] += 1
        assert offset == len(token_ids) <= 64
    assert actual == expected
    assert (
        rows(
            assign_pieces_to_sequences(
                split_into_pieces(create_documents_df(spark, []), vocabulary)
            )
        )
        == []
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_rows_are_distributed_across_shards(spark, hot_id):
    pieces = [(hot_id if n % 2 else 100 + n, 0, 2048) for n in range(2000)]
    pieces_df = create_df(spark, "doc_id long, piece int, length long", pieces)
    sequence_ids = [
        sequence_id
        for (sequence_id,) in rows(
            assign_pieces_to_sequences(pieces_df, shard_pieces=200), "sequence_id"
        )
    ]
    assert len(set(sequence_ids)) == len(sequence_ids) == 2000
    assert max(Counter(sequence_id % 10 for sequence_id in sequence_ids).values()) < 300


def test_sharded_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(7)
    pieces = [
        (n, 0, rng.choice([300, rng.randint(1, 900), rng.randint(1, 2048)]), "x")
        for n in range(6000)
    ]
    pieces_df = create_df(
        spark, "doc_id long, piece int, length long, offset string", pieces
    )
    result, repartitioned_result = (
        rows(assign_pieces_to_sequences(pieces_df.repartition(n), shard_pieces=2000))
        for n in (2, 5)
    )
    assert result == repartitioned_result
    sequence_lengths = Counter()
    for _, _, length, sequence_id, _ in result:
        sequence_lengths[sequence_id] += length
    single_shard_bins = packed_lengths([length for _, _, length, _ in pieces], 2048)
    assert max(sequence_lengths.values()) == 2048 and len(
        sequence_lengths
    ) <= 1.005 * len(single_shard_bins)
