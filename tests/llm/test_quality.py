import random
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest

from oddsmill.llm.documents import select_texts
from oddsmill.llm.quality import assess_quality, filter_by_quality
from oddsmill.llm.robust_covariance import fit_robustly, truncated_covariance_ratio
from oddsmill.llm.text_statistics import with_text_statistics
from tests.building import create_df
from tests.comparing import to_records, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

GROUP_SCHEMA = "lang string, source string"
MEMBER_SCHEMA = "stratum string, x array<double>"
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(8)
    parts = ["a ", "b ", "a\n", "A\t", "#<é📉 ", "\r\n", " \n"]
    texts = [
        "".join(rng.choices(parts, [9, 5, 3, 1, 1, 1, 1], k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        generate_text(rng, 200_000) + " and so on and on" * 3,
    ]
    result_df = with_text_statistics(
        select_texts(create_documents_df(spark, enumerate(texts)))
    )
    assert rows(result_df, "doc_id", *BASE_METRICS) == [
        (n, *counted(text or "")) for n, text in enumerate(texts)
    ]


def test_fit_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(9)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    inliers = rng.multivariate_normal([3, -1], covariance, 4000)
    # Multivariate outliers: each coordinate on its own is within the inlier range.
    outliers = rng.normal([6, -4], 0.4, (2000, 2))
    members = [("mixed", x) for x in [*inliers.tolist(), *outliers.tolist()]] + [
        ("tied", [1.0, 2.0])
    ] * 9
    fits_df = fit_robustly(create_df(spark, MEMBER_SCHEMA, members), 2, 0.6)
    (_, center, precision), (_, tied_center, tied_precision) = rows(fits_df)
    assert center == pytest.approx([3, -1], abs=0.06)
    assert -precision[1] / (precision[0] * precision[3]) ** 0.5 == pytest.approx(
        0.8, abs=0.02
    )
    assert (*tied_center, *tied_precision) == pytest.approx((1, 2, 1, 0, 0, 1))


def test_minimum_determinant_subset_matches_exhaustive_search(spark):
    rng, groups = np.random.default_rng(11), {}
    for i in range(20):
        inliers = rng.normal(size=(9, 2)) @ [[1, rng.uniform(-0.5, 0.5)], [0, 1]]
        outliers = rng.choice([-1, 1], 2) * rng.uniform(8, 16, (3, 2))
        groups[f"{i:02}"] = np.vstack([inliers, outliers]) * rng.choice([1, 1000], 2)
    members = [
        (stratum, x) for stratum, group in groups.items() for x in group.tolist()
    ]
    fits_df = fit_robustly(
        create_df(spark, MEMBER_SCHEMA, members), 2, 0.75, reweight=False
    )
    for stratum, center, precision in rows(fits_df):
        subsets = map(np.array, combinations(groups[stratum], 9))
        best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        assert center == pytest.approx(best_subset.mean(axis=0))
        covariance = np.cov(best_subset.T, bias=True) / truncated_covariance_ratio(
            0.75, 2
        )
        assert np.linalg.inv(np.reshape(precision, (2, 2))) == pytest.approx(
            covariance, rel=0.05
        )


def test_rejects_multivariate_outlier_texts(spark):
    """In these synthetic texts, the number of trailing commas increases with word length."""
    rng = random.Random(12)

    def make_text(word_length, n_commas):
        words = [
            "".join(rng.choices(ascii_lowercase, k=word_length))
            for _ in range(rng.randint(190, 210))
        ]
        return " ".join(word + "," * (i < n_commas) for i, word in enumerate(words))

    inlier_params = [
        (word_length, 10 * word_length + rng.randint(-3, 3))
        for word_length in list(range(4, 13)) * 12
    ]
    text_params = [(5, 110), (11, 50), *inlier_params]
    docs_df = create_documents_df(
        spark,
        [(n, make_text(*params), "aa", "web") for n, params in enumerate(text_params)],
        GROUP_SCHEMA,
    )
    assert rows(assess_quality(docs_df).where("NOT kept"), "doc_id") == [(0,), (1,)]


def test_quality_is_assessed_per_language_and_source(spark, written_plans):
    rng = random.Random(10)

    def make_text():
        return generate_text(rng, rng.choice([15, 60, 200, 900]))

    def make_tabular_text():
        return " | ".join(make_text().split())

    clean_rows = [
        (make_text(), "aa", source) for source in ["web", None] * 60 + ["rare"]
    ]
    clean_rows += [(make_tabular_text(), "aa", "tables") for _ in range(55)] + [
        (make_text(), None, None)
    ]
    # Synthetic low-quality documents.
    repetitive_text = " ".join(f"{word} {word}" for word in make_text().split())
    low_quality_rows = [(make_tabular_text(), "aa", "web") for _ in range(25)] + [
        (make_text().upper(), "aa", "rare")
    ]
    low_quality_rows += [
        (repetitive_text, "bb", "web"),
        ("too short", "aa", None),
        (None, None, None),
    ]
    # All ids are duplicated or null, so rows must be filtered by text rather than by id.
    docs_df = create_documents_df(
        spark,
        [(n % 7 or None, *row) for n, row in enumerate(clean_rows + low_quality_rows)],
        GROUP_SCHEMA,
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(rows(filtered_df, "text", "lang", "source")) == Counter(clean_rows)
    assert not [
        plan for plan in written_plans if re.search("Python|Pandas|InArrow", plan)
    ]


def test_base_rules_at_boundary_values(spark):
    def make_text_with_repeats(n_words):
        return " ".join(
            ["a b c d e", *(f"w{n}" for n in range(n_words - 10)), "a b c d e"]
        )

    texts = [
        "a b c d e f g h i",
        "a b c d e f g h i j",
        make_text_with_repeats(49),
        make_text_with_repeats(50),
    ]
    result_df = assess_quality(
        create_documents_df(
            spark,
            [(n, text, "aa", "web") for n, text in enumerate(texts)],
            GROUP_SCHEMA,
        )
    )
    assessments = sorted(to_records(result_df), key=lambda row: row["doc_id"])
    assert [row["base_failed"] for row in assessments] == [True, False, True, False]
    assert all(
        (row["distance"] is None and not row["kept"]) == row["base_failed"]
        for row in assessments
    )
