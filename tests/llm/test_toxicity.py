"""Tests for the toxicity classifier. The toxic terms in this module are made-up nonsense words."""

import math
import random
import re
from collections import defaultdict
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddsmill.llm.ftrl import FtrlLearner, FtrlParams, FtrlState, merged
from oddsmill.llm.toxicity import MAX_EPOCHS, score_toxicity, train_toxicity_model
from tests.building import create_df
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_example(rng, doc_id):
    """Return a (text, label) pair.

    A text is toxic if it contains "blarg", or "snork" followed by "gump" with one word between.
    """
    filler = generate_text(rng, 1)
    phrase, label = [
        ("", 0),
        ("Blarg!", 1),
        (f"snork {filler} gump", 1),
        (f"gump {filler} snork", 0),
    ][doc_id % 4]
    return f"{generate_text(rng, 8)} {phrase} {generate_text(rng, 8)}", label


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    texts, labels = zip(*(generate_example(rng, doc_id) for doc_id in range(2400)))
    docs_df = create_documents_df(
        spark, [*enumerate(texts), *enumerate(EDGE_CASE_TEXTS, 5000), (None, "blarg")]
    )
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [*enumerate(labels), (0, 0), (None, 0), (5000, 0), (5001, None), (9999, 1)],
    )
    return train_toxicity_model(
        docs_df, labels_df, max_examples=2300, shard_examples=800
    )


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark, model):
    rng = random.Random(17)
    texts, labels = zip(*(generate_example(rng, doc_id) for doc_id in range(400)))
    scores = rows(score_toxicity(create_documents_df(spark, enumerate(texts)), model))
    assert (
        sum((score > 0.5) == label for (_, score), label in zip(scores, labels)) >= 396
    )
    assert len(model.features) < 500


def test_scores_every_document_without_truncation(spark, model):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        *[(99, "zzz " * 400_000 + "blarg")] * 2,
    ]
    scores = rows(score_toxicity(create_documents_df(spark, input_rows), model))
    assert len(scores) == len(input_rows)
    assert all(
        0 < score < 1 and (score > 0.5) == (doc_id == 99) for doc_id, score in scores
    )
    assert rows(score_toxicity(create_documents_df(spark, []), model)) == []


def test_scores_are_calibrated(spark):
    """The same two words are labeled toxic 70% of the time in one order and 30% in the other."""
    texts = ["snork gump", "gump snork"]
    labels = [
        (doc_id, int(doc_id // 2 % 10 < (7, 3)[doc_id % 2])) for doc_id in range(2000)
    ]
    docs_df = create_documents_df(spark, enumerate(texts * 1000))
    params = FtrlParams(alpha=0.3, l1=1.0)
    model = train_toxicity_model(
        docs_df, create_df(spark, LABEL_SCHEMA, labels), rates=params
    )
    scores = dict(
        rows(score_toxicity(create_documents_df(spark, enumerate(texts)), model))
    )
    assert scores == pytest.approx({0: 0.7, 1: 0.3}, abs=0.06)


def test_sharded_training_matches_sequential_training_on_rare_words(spark):
    rng = random.Random(19)
    toxic_words = {doc_id: "blarg" for doc_id in range(0, 5000, 19)}
    toxic_words |= {doc_id: "zorgle" for doc_id in range(7, 5000, 200)}
    texts = [
        f"{generate_text(rng, 5)} {toxic_words.get(doc_id, '')}"
        for doc_id in range(5000)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id in toxic_words)) for doc_id in range(5000)],
    )
    eval_df = create_documents_df(spark, enumerate(["Ka zorgle to.", "Ka to."]))
    sharded, sequential = (
        dict(
            rows(
                score_toxicity(
                    eval_df,
                    train_toxicity_model(docs_df, labels_df, shard_examples=size),
                )
            )
        )
        for size in (200, 5000)
    )
    assert sharded[0] > 0.7 and sharded[1] < 0.02
    assert sharded == pytest.approx(sequential, abs=0.15)


def test_empty_training_set_yields_neutral_score(spark):
    docs_df = create_documents_df(spark, [(1, "blarg")])
    assert rows(
        score_toxicity(
            docs_df, train_toxicity_model(docs_df, create_df(spark, LABEL_SCHEMA, []))
        )
    ) == [(1, 0.5)]


class ReferenceFtrlLearner:
    """Reference implementation of the published FTRL-Proximal algorithm, without feature hashing."""

    def __init__(self, rates):
        self.rates = rates
        self.z = defaultdict(float)
        self.n = defaultdict(float)

    def weight(self, i):
        thresholded_z = math.copysign(max(abs(self.z[i]) - self.rates.l1, 0), self.z[i])
        inverse_rate = (self.rates.beta + math.sqrt(self.n[i])) / self.rates.alpha
        return -thresholded_z / (inverse_rate + self.rates.l2)

    def predict(self, features):
        return 1 / (
            1 + math.exp(-sum(self.weight(i) * value for i, value in features.items()))
        )

    def learn(self, features, label):
        error = self.predict(features) - label
        for i, value in features.items():
            updated_n = self.n[i] + (error * value) ** 2
            sigma = (math.sqrt(updated_n) - math.sqrt(self.n[i])) / self.rates.alpha
            self.z[i] += error * value - sigma * self.weight(i)
            self.n[i] = updated_n
        return -math.log(1 - abs(error))


def test_ftrl_updates_match_reference_learner():
    params = FtrlParams(alpha=0.5, beta=1.0, l1=1.0, l2=0.1)
    rng = random.Random(18)
    learner = FtrlLearner(6, params, FtrlState.blank())
    reference = ReferenceFtrlLearner(params)
    for _ in range(200):
        features = rng.sample(range(6), 3)
        reference.learn(dict.fromkeys(features, 1), int(2 in features))
        learner.update(np.array(features), np.ones(3, np.float32), int(2 in features))
    weights = merged(FtrlState.blank(), learner.progress(0, 6), params).weights(params)
    assert weights == pytest.approx([reference.weight(i) for i in range(6)], abs=1e-3)


def test_single_shard_scores_match_reference_learner(spark):
    def extract_features(text):
        words = re.findall(r"\w+", text.lower())
        skip_grams = (
            (gap, *pair)
            for gap in (1, 2, 3)
            for pair in zip_longest(words, words[gap:])
        )
        return dict.fromkeys([None, *words], 1) | dict.fromkeys(skip_grams, 0.25)

    rng = random.Random(21)
    examples = [(doc_id, *generate_example(rng, doc_id)) for doc_id in range(300)]
    train_df = create_df(spark, "doc_id long, text string, toxic int", examples)
    sorted_rows = train_df.sort(F.xxhash64("doc_id")).collect()
    reference = ReferenceFtrlLearner(FtrlParams())
    losses = []
    while len(losses) < 3 or (2 * losses[-1] < losses[-3] and len(losses) < MAX_EPOCHS):
        losses.append(
            sum(
                reference.learn(extract_features(row.text), row.toxic)
                for row in sorted_rows
            )
        )
    expected = {
        doc_id: reference.predict(extract_features(text))
        for doc_id, text, _ in examples
    }
    scores_df = score_toxicity(train_df, train_toxicity_model(train_df, train_df))
    assert dict(rows(scores_df)) == pytest.approx(expected, abs=0.002)
