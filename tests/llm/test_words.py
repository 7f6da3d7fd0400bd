import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oddsmill.llm.arrays import HashLookup
from oddsmill.llm.distributions import (
    chi_squared_critical_value,
    chi_squared_sf,
    hypergeometric_lower_tail,
)
from oddsmill.llm.documents import select_texts
from oddsmill.llm.tasks import slice_batches, sum_arrays
from oddsmill.llm.words import (
    iter_shingle_sets,
    tokenize_on_whitespace,
    tokenize_unicode,
)
from tests.comparing import rows

TEXTS = st.lists(st.text("aAbÉé \n\t\x00\xa0.", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashing_preserves_shingle_counts_and_overlaps(texts, width):
    def build_reference_shingles(text):
        words = re.findall(rb"\S+", text.encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    hashed = [
        set(shingles)
        for shingles in iter_shingle_sets(
            tokenize_on_whitespace(pa.array(texts)), width
        )
    ]
    expected = [build_reference_shingles(text) for text in texts]
    assert [len(shingles) for shingles in hashed] == [
        len(shingles) for shingles in expected
    ]
    assert [len(a & b) for a, b in pairwise(hashed)] == [
        len(a & b) for a, b in pairwise(expected)
    ]


def test_unicode_tokenizer_splits_on_punctuation_and_folds_case():
    words = tokenize_unicode(pa.array(["", "“ÉTÉ”—été_2 ПРИВЕТ!", "a日本語です。b"]))
    assert [
        [word.decode("utf-32-le") for word in words.spelled(i)] for i in range(3)
    ] == [
        [],
        ["été", "été", "2", "привет"],
        ["a", "日", "本", "語", "です", "b"],
    ]
    assert len(set(words.hashes)) == len(words.hashes) - 1


def test_hash_lookup_returns_all_matches():
    lookup = HashLookup(np.array([3, 3, 2**40 + 3, 2**63], np.uint64))
    query_indices, key_indices = lookup.find(
        np.array([2**63, 4, 3, 2**41 + 3], np.uint64)
    )
    assert list(zip(query_indices, key_indices)) == [(0, 3), (2, 0), (2, 1)]


def test_slice_batches_limits_size_and_preserves_all_rows():
    batch = pa.record_batch({"text": ["aa", "bb", "c" * 9, "", "dddd", "e"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch], size=4)
    ]
    assert slices == [["aa", "bb"], ["c" * 9], ["", "dddd"], ["e"]]


def test_sum_arrays_aggregates_across_multiple_levels(spark):
    ones = F.lit(np.ones(2).tobytes()).alias("counts")
    sums_df = sum_arrays(
        spark.range(70, numPartitions=70).select(F.expr("id % 2 AS k"), ones), "k"
    )
    assert rows(sums_df) == [(key, np.full(2, 35.0).tobytes()) for key in (0, 1)]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text deliberately contains invalid UTF-8.
    assert rows(select_texts(spark.sql("SELECT 1 doc_id, string(X'61FF') text"))) == [
        (1, "a\ufffd")
    ]


def test_distributions_match_reference_values():
    assert chi_squared_sf(3.841, 1) == pytest.approx(0.05, rel=1e-3)
    assert chi_squared_sf(20.090, 8) == pytest.approx(0.01, rel=1e-3)
    assert chi_squared_critical_value(0.025, 9) == pytest.approx(19.023, rel=1e-4)
    assert hypergeometric_lower_tail(2, draws=2, marked=3, size=4) == 0.5
