import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from oddsmill.llm.arrays import lengths_to_offsets
from oddsmill.llm.language import (
    BUCKETS,
    SWITCH_PENALTY,
    identify_languages,
    train_language_model,
    viterbi,
)
from tests.comparing import to_records, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

# Synthetic languages for testing.
SYLLABLES = {
    "aa": "ka to mi ra ne su",
    "bb": "sch ung ver ich pf ka",
    "cc": "ка ро жи ну ще ль",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = [*SYLLABLES, "aa"] * 10
    labelled_rows = [
        (n, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (7, "", "bb"),
        (8, generate_text(rng, 9000, SYLLABLES["bb"]), None),
    ]
    return train_language_model(
        create_documents_df(spark, labelled_rows + edge_case_rows, "lang string")
    )


@pytest.mark.parametrize("penalty", [0.0, 1.5, 50.0])
def test_viterbi_finds_optimal_path(penalty):
    lengths = [5, 0, 1, 7, 3, 7]
    scores = np.random.default_rng(2).normal(size=(sum(lengths), 3))
    offsets = lengths_to_offsets(lengths)
    labels = viterbi(scores, offsets, penalty)
    for start, end in pairwise(offsets):

        def score_path(path):
            switches = sum(prev != curr for prev, curr in pairwise(path))
            return (
                sum(scores[start + i, label] for i, label in enumerate(path))
                - penalty * switches
            )

        best_score = max(map(score_path, product(range(3), repeat=end - start)))
        assert score_path(labels[start:end]) == pytest.approx(best_score)


def test_predictions_match_exact_counts_and_exhaustive_search(spark):
    def extract_features(word):
        padded = f" {word} "
        ngrams = (
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        )
        return [(word,), *ngrams]

    def make_word(lang):
        return "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))

    def score_word(word):
        frequencies = np.array(
            [
                [counts[key] / counts.total() for counts in feature_counts]
                for key in extract_features(word)
            ]
        )
        background = frequencies.mean(axis=1, keepdims=True) + 1 / BUCKETS
        log_probs = np.log(frequencies + 0.01 * background).sum(axis=0) / 4
        return np.maximum(log_probs - log_probs.max(), -5)

    def predict_language(words):
        word_scores = list(map(score_word, words))

        def score_path(path):
            switches = sum(prev != curr for prev, curr in pairwise(path))
            return (
                sum(row[label] for row, label in zip(word_scores, path))
                - SWITCH_PENALTY * switches
            )

        *_, second_best, best = sorted(
            product((0, 1), repeat=len(words)), key=score_path
        )
        char_margin = sum(
            len(word) * (2 * label - 1) for word, label in zip(words, best)
        )
        return (
            languages[char_margin > 0]
            if score_path(best) > score_path(second_best) + 0.5
            else None
        )

    rng, languages = random.Random(3), ["aa", "bb"]
    training_words = [
        [make_word(lang) for _ in range(size)]
        for lang, size in zip(languages, (300, 200))
    ]
    feature_counts = [
        Counter(key for word in words for key in extract_features(word))
        for words in training_words
    ]
    texts = [
        [make_word(lang) for lang in sorted(rng.choices(languages, k=8))]
        for _ in range(80)
    ]
    labelled_df = create_documents_df(
        spark, zip((0, 1), map(" ".join, training_words), languages), "lang string"
    )
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    actual = rows(
        identify_languages(docs_df, train_language_model(labelled_df)),
        "doc_id",
        "lang_pred",
    )
    expected_without_ties = {
        pair for pair in enumerate(map(predict_language, texts)) if pair[1]
    }
    assert len(expected_without_ties) > 70 and expected_without_ties <= set(actual)


def test_spans_split_on_passages_and_scripts_but_not_single_words(spark, model):
    first = "📉 Tomira nesu rami verung mito sune tora"
    second = "Verschung ichpf ungver schich verich pfung schver ungich ichsch"
    text = f"{first}. {second} - рожи"
    (result,) = to_records(
        identify_languages(create_documents_df(spark, [(1, text)]), model)
    )
    spans = [
        (span["lang"], text[span["start"] : span["end"]]) for span in result["spans"]
    ]
    assert spans == [("aa", first[2:]), ("bb", second), ("cc", "рожи")]
    assert result["lang_pred"] == "bb" and result["score"] == pytest.approx(
        55 / 91, abs=0.01
    )


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(3)
    text = (
        generate_text(rng, 20_000, SYLLABLES["aa"])
        + " "
        + generate_text(rng, 30_000, SYLLABLES["bb"])
    )
    assert rows(
        identify_languages(create_documents_df(spark, [(1, text)]), model), "lang_pred"
    ) == [("bb",)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ทดสอบ"), (4, "a")]
    actual = to_records(
        identify_languages(create_documents_df(spark, input_rows), model)
    )
    assert len(actual) == len(input_rows)
    for row in actual:
        has_letter = any(map(str.isalpha, dict(input_rows)[row["doc_id"]] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter and bool(row["spans"]) == has_letter


def test_empty_inputs(spark, model):
    empty_df = create_documents_df(spark, [], "lang string")
    assert rows(identify_languages(empty_df, model)) == []
    assert rows(identify_languages(create_documents_df(spark, [(1, "")]), model)) == [
        (1, "und", 0.0, [])
    ]
    untrained_model = train_language_model(empty_df)
    assert rows(
        identify_languages(create_documents_df(spark, [(1, "a")]), untrained_model)
    ) == [(1, "und", 0.0, [])]
