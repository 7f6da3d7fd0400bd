"""Tests for secret scanning. All keys and passwords in this module are fake."""

import math
import random
import re
from collections import Counter
from pathlib import Path
from statistics import NormalDist

import pyspark.sql
import pytest

from oddsmill.llm.distributions import chi_squared_sf, normal_two_sided_p_value
from oddsmill.llm.secret_scan import (
    BASE62,
    ENCODINGS,
    find_secrets,
    benjamini_hochberg_cutoff,
    infer_encoding,
    randomness_p_value,
    word_likeness_score,
)
from tests.comparing import to_records, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

ALPHABETS = {encoding.name: list(encoding.values) for encoding in ENCODINGS}
NON_SECRET_TEXTS = [
    "internationalizationsverordnung",
    "getDefaultConfigurationManagerFactory",
    "SPARK_EXECUTOR_MEMORY_OVERHEAD_FACTOR",
    "usr/local/lib/python3/site/packages",
    "how-to-bake-bread-in-10-easy-steps",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "4845168114407329",
]


def key(draw, encoding, length):
    return "".join(draw.choices(ALPHABETS[encoding], k=length))


def scan_secrets(spark, texts):
    results = sorted(
        to_records(find_secrets(create_documents_df(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in row["secrets"]]
        for text, row in zip(texts, results, strict=True)
    ]


def test_patterns_match_leftmost_and_invalid_matches_are_dropped(spark):
    zeros = "0" * 24
    cases = {
        '📉 é API_Key" :  "abc123" and apikey=short': [
            ("assign", 'API_Key" :  "abc123')
        ],
        # The first match consumes the second keyword and is dropped because its value is too short.
        "secret=token: abcdefgh": [],
        "to\u212aen=abcdefgh pa\u017fsword=abcdefgh": [],
        f"token={zeros}": [("assign", f"token={zeros}"), ("hex", zeros)],
        f"{zeros[1:]} x{zeros}A": [("hex", zeros)],
        f"AKIA{'A' * 15} AKIA{'A' * 16}": [("access", "AKIA" + "A" * 16)],
        generate_text(random.Random(1), 300_000)
        + " passwd:hunter22": [("assign", "passwd:hunter22")],
    }
    assert scan_secrets(spark, [*cases, *EDGE_CASE_TEXTS]) == [
        *cases.values(),
        *[[]] * len(EDGE_CASE_TEXTS),
    ]


def test_detects_random_strings_and_ignores_non_secrets(spark):
    rng = random.Random(11)
    encoding_names = ["hex", "base32", "base36", "base62", "base64", "base64url"]
    keys = [
        key(rng, name, length)
        for name in encoding_names
        for length in (24, 40, 200)
        for _ in range(20)
    ]
    key_in_path = "Qm7xK2pZr9LwT4vBn8YsD1hJ"
    texts = [f"see {word}." for word in keys + NON_SECRET_TEXTS * 20] + [
        f"org/services/hooks/incoming/{key_in_path}"
    ]
    findings = scan_secrets(spark, texts)
    reported = [[string for _, string in spans] for spans in findings]
    assert sum(
        strings == [word] for strings, word in zip(reported, keys)
    ) >= 0.97 * len(keys)
    assert not any(findings[len(keys) : -1])
    assert findings[-1] == [("random_base62", key_in_path)]


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_p_values_of_random_strings_are_approximately_uniform(encoding):
    rng = random.Random(12)
    strings = ("".join(rng.choices(list(encoding.values), k=32)) for _ in range(1000))
    p_values = sorted(randomness_p_value(string, encoding) for string in strings)
    assert p_values[25] > 0.01 and 0.42 < p_values[500] < 0.58


def test_infers_narrowest_encoding():
    expected = {
        "123": "decimal",
        "1f": "hex",
        "Z2": "base32",
        "Z9": "base36",
        "abc": "base62",
        "a+": "base64",
    }
    assert {string: infer_encoding(string).name for string in expected} == expected
    assert infer_encoding("a+-") is None


@pytest.mark.parametrize("keys", [0, 3, 400])
def test_cutoff_matches_benjamini_hochberg_procedure(keys):
    rng = random.Random(keys)
    null_dist = NormalDist(120, 22)
    null_bins = [round(null_dist.inv_cdf(rank / 2000)) for rank in range(1, 2000)]
    score_bins = sorted(null_bins + [round(rng.gauss(10, 16)) for _ in range(keys)])
    p_values = (null_dist.cdf(score_bin + 1) for score_bin in score_bins)
    significant_ranks = [
        rank for rank, p in enumerate(p_values, 1) if p <= 0.01 * rank / len(null_bins)
    ]
    cutoff = benjamini_hochberg_cutoff(Counter(score_bins), 0.01)
    assert sum(score_bin < cutoff for score_bin in score_bins) == pytest.approx(
        max(significant_ranks, default=0), abs=1
    )


def names_in_source_code(_draw):
    sources = (
        path.read_text() for path in Path(pyspark.sql.__file__).parent.rglob("*.py")
    )
    return {
        name for source in sources for name in re.findall(r"[A-Za-z0-9_-]{20,}", source)
    }


def names_full_of_acronyms(draw):
    """Generate acronym-heavy identifiers.

    The short ones look so random that short keys cannot be reliably distinguished from them.
    """
    parts = """get set as by of to is new max key job file row api url xml sql json http id io db
        utf8 v2 sha256 when not matched source save hadoop stream config buffer factory quick
        index""".split()
    styles = [
        lambda words: "".join(map(str.title, words)),
        lambda words: "".join(
            word.upper() if len(word) == 3 else word.title() for word in words
        ),
        lambda words: "_".join(words).upper(),
        "-".join,
        "".join,
    ]
    return {
        draw.choice(styles)(draw.sample(parts, draw.randint(4, 11)))
        for _ in range(20_000)
    }


@pytest.mark.parametrize(
    ("make_names", "recalls"),
    [(names_in_source_code, (0.9, 0.97)), (names_full_of_acronyms, (0, 0.8))],
)
def test_false_discovery_rate_on_identifiers_is_bounded_across_lengths(
    spark, make_names, recalls
):
    rng = random.Random(13)
    identifiers = make_names(rng)
    keys = {
        key(rng, name, rng.randint(20, 63)) for name in ("base62", "base64url") * 600
    }
    (findings,) = scan_secrets(spark, [" ".join(sorted(identifiers | keys))])
    flagged_as_random = {
        string for kind, string in findings if kind.startswith("random_")
    }
    for lengths, min_recall in zip([range(20, 32), range(32, 64)], recalls):
        reported = {string for string in flagged_as_random if len(string) in lengths}
        assert len(reported - keys) <= math.ceil(0.01 * len(reported))
        assert len(reported & keys) >= min_recall * sum(
            len(secret) in lengths for secret in keys
        )


def test_randomness_p_value_matches_manual_calculation():
    decimal, string = infer_encoding("0"), "09" * 15
    # Two of the ten digits occur 15 times each (expected count: 3), and all 29 adjacent pairs
    # alternate between the minimum and maximum digit.
    pearson_chi2 = (2 * 12**2 + 8 * 3**2) / 3
    runs_z = -(29**0.5)
    serial_z = -(4.5**2 / 8.25) * 29**0.5
    correlation = 2.5**2 / 8.25
    residual_z = (serial_z - correlation * runs_z) / (1 - correlation**2) ** 0.5
    p_values = (
        chi_squared_sf(pearson_chi2, 9),
        normal_two_sided_p_value(runs_z),
        normal_two_sided_p_value(residual_z),
    )
    expected = chi_squared_sf(-2 * math.log(math.prod(p_values)), 6)
    assert math.log(randomness_p_value(string, decimal)) == pytest.approx(
        math.log(expected)
    )


def test_word_likeness_score_of_random_strings_is_standard_normal():
    rng = random.Random(14)
    score_dist = NormalDist.from_samples(
        word_likeness_score(key(rng, "base62", 24), BASE62) for _ in range(3000)
    )
    assert (score_dist.mean, score_dist.stdev) == pytest.approx((0, 1), abs=0.06)


def test_returns_one_result_per_input_row(spark):
    assert (
        rows(
            find_secrets(
                create_documents_df(spark, [(None, None), (1, "a"), (1, "a")])
            ),
            "secrets",
        )
        == [([],)] * 3
    )
    assert rows(find_secrets(create_documents_df(spark, []))) == []
