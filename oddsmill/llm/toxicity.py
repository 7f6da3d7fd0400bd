"""Score toxicity with sparse logistic regression over hashed unigrams, bigrams and skip-grams.

Labelled texts are hash-partitioned into shards. In each epoch, every shard starts from the same
FTRL-proximal state and trains on one example at a time. All feature updates are then merged,
however small, so that the L1 penalty applies to the combined evidence from all shards. The model
keeps only the nonzero weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    offsets_to_parent_indices,
    run_offsets,
)
from oddsmill.llm.documents import select_texts
from oddsmill.llm.ftrl import (
    FtrlLearner,
    FtrlUpdate,
    FtrlParams,
    FtrlState,
    logistic,
    merged,
)
from oddsmill.llm.storage import iter_parquet_rows
from oddsmill.llm.tasks import (
    Columns,
    map_cogroups,
    map_partitions,
    compute_num_partitions,
    eager_shuffle_cleanup,
    slice_batches,
)
from oddsmill.llm.words import tokenize_unicode
from oddsmill.runtime.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)

MAX_EXAMPLES = 500_000
SHARD_EXAMPLES = 8_000
MAX_EPOCHS = 8

# Words hash into the lower half of the feature space and word pairs into the upper half, which
# bounds the state and model size. Feature 0 is present in every text and serves as the intercept.
_HALF_BITS = 22
NUM_FEATURES = 2 << _HALF_BITS
# Distance between the words of a pair: 1 for a bigram, more for a skip-gram.
_PAIR_DISTANCES = (1, 2, 3)
# Pairs outnumber words and carry redundant signal, so they are down-weighted.
_PAIR_VALUE = 0.25
# Shard updates are merged in feature ranges of this size, packed as arrays of the dtypes below.
_FEATURES_PER_RANGE = NUM_FEATURES // 128
_UPDATE_DTYPES = {
    "features": "<i4",
    "steps": "<f4",
    "growth": "<f4",
    "sightings": "<i4",
}
_STATE_DTYPES = {"features": "<i4", "z": "<f4", "n": "<f4"}


class ToxicityModel(NamedTuple):
    """Features with nonzero weights, in ascending order, and their log-odds contributions."""

    features: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rates: FtrlParams = FtrlParams(),
    max_epochs: int = MAX_EPOCHS,
    max_examples: int = MAX_EXAMPLES,
    shard_examples: int = SHARD_EXAMPLES,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (``doc_id``, ``toxic``).

    At most `max_examples` labels are sampled, by a hash of the id. An id with conflicting labels is
    treated as toxic, and every row with a labelled id is a training example. Null labels and ids
    are ignored. With no examples, the model has no weights and scores every text 0.5.

    Regardless of data size, training stops early when two more epochs fail to halve the log loss.
    """
    sampled_labels, metrics = materialize_with_metrics(
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples),
        examples=F.count("*"),
    )
    num_shards = compute_num_partitions(metrics["examples"], shard_examples)
    sharded_docs = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", F.xxhash64("doc_id"))
    )
    epochs = IterationState()
    losses = [np.inf, np.inf]
    state = docs.sparkSession.createDataFrame([], _build_schema(_STATE_DTYPES)).limit(0)
    with eager_shuffle_cleanup(docs.sparkSession):
        examples = materialize(sharded_docs.select("shard", "text", "toxic"))
        for _ in range(max_epochs):
            state, metrics = epochs.advance(
                _train_epoch(examples, state, rates), loss=F.sum("loss")
            )
            if not metrics["loss"] or 2 * metrics["loss"] >= losses[-2]:
                break
            losses.append(metrics["loss"])
    return _build_model(state, rates)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

    A text that is null or has no words is scored by the intercept alone. Rows with a duplicate or
    null ``doc_id`` are scored like any other.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model_features, weights = broadcast_model.value
        intercept = weights[model_features == 0].sum()
        has_weight = np.zeros(NUM_FEATURES, bool)
        has_weight[model_features[model_features > 0]] = True
        for batch in slice_batches(batches):
            features, offsets = _extract_features(batch["text"])
            word_idx, col_idx = np.nonzero(has_weight.take(features))
            keys = np.sort(
                offsets_to_parent_indices(offsets)[word_idx] * NUM_FEATURES
                + features[word_idx, col_idx]
            )
            row_idx, active_features = np.divmod(
                keys[run_offsets(keys)[:-1]], NUM_FEATURES
            )
            margins = np.bincount(
                row_idx,
                weights[np.searchsorted(model_features, active_features)],
                batch.num_rows,
            )
            yield {
                "doc_id": batch["doc_id"],
                "score": logistic(margins + float(intercept)),
            }

    return map_partitions(
        select_texts(docs), score_partition, "doc_id long, score double"
    )


def _train_epoch(examples: DataFrame, state: DataFrame, rates: FtrlParams) -> DataFrame:
    """Train for one epoch and return the updated state with the training ``loss``.

    The state has one row per feature range. It is a materialized table that the shards read
    directly, so it never passes through the driver.
    """
    state_files = state.inputFiles()

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        initial_state = FtrlState(
            *_unpack_arrays(iter_parquet_rows(state_files), _STATE_DTYPES)
        )
        for _, shard in groupby(_iter_examples(batches), itemgetter(0)):
            learner = FtrlLearner(NUM_FEATURES, rates, initial_state)
            for _, features, label in shard:
                learner.update(features, _values(features), label)
            for range_start in range(0, NUM_FEATURES, _FEATURES_PER_RANGE):
                update = learner.progress(
                    range_start, range_start + _FEATURES_PER_RANGE
                )
                if len(update.features):
                    loss = learner.loss if range_start == 0 else 0.0
                    yield {
                        "first": [range_start],
                        "loss": [loss],
                        **_pack_arrays(update, _UPDATE_DTYPES),
                    }

    def merge_updates(updates: pa.Table, state_rows: pa.Table) -> Columns:
        initial_state = FtrlState(*_unpack_arrays([state_rows], _STATE_DTYPES))
        new_state = _pack_arrays(
            merged(
                initial_state,
                FtrlUpdate(*_unpack_arrays([updates], _UPDATE_DTYPES)),
                rates,
            ),
            _STATE_DTYPES,
        )
        return {
            "first": updates["first"][:1],
            "loss": [updates["loss"].to_numpy().sum()],
            **new_state,
        }

    shard_updates = map_partitions(
        examples, train_partition, _build_schema(_UPDATE_DTYPES)
    )
    return map_cogroups(
        shard_updates, state, ["first"], merge_updates, _build_schema(_STATE_DTYPES)
    )


def _build_model(state: DataFrame, rates: FtrlParams) -> ToxicityModel:
    def extract_nonzero_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch_state = FtrlState(*_unpack_arrays([batch], _STATE_DTYPES))
            weights = batch_state.weights(rates) * _values(batch_state.features)
            yield {
                "feature": batch_state.features[weights != 0],
                "weight": weights[weights != 0],
            }

    weight_table = (
        map_partitions(state, extract_nonzero_weights, "feature int, weight float")
        .toArrow()
        .sort_by("feature")
    )
    return ToxicityModel(*(column.to_numpy() for column in weight_table.columns))


def _build_schema(dtypes: dict[str, str]) -> str:
    return ", ".join(["first int, loss double", *(f"{name} binary" for name in dtypes)])


def _pack_arrays(arrays: FtrlUpdate | FtrlState, dtypes: dict[str, str]) -> Columns:
    """Pack arrays into one row, delta-encoding features and byte-shuffling to aid compression."""
    arrays = arrays._replace(features=np.diff(arrays.features, prepend=0))
    return {
        name: [
            getattr(arrays, name)
            .astype(dtype)
            .view(np.uint8)
            .reshape(-1, 4)
            .T.tobytes()
        ]
        for name, dtype in dtypes.items()
    }


def _unpack_arrays(
    batches: Iterable[pa.RecordBatch | pa.Table], dtypes: dict[str, str]
) -> list[np.ndarray]:
    """Unpack the arrays from all rows and concatenate them in feature range order."""
    arrays = {name: [np.empty(0, dtype)] for name, dtype in dtypes.items()}
    rows = (row for batch in batches for row in batch.to_pylist())
    for row in sorted(rows, key=itemgetter("first")):
        for name, dtype in dtypes.items():
            values = (
                np.frombuffer(row.pop(name), np.uint8)
                .reshape(4, -1)
                .T.ravel()
                .view(dtype)
            )
            arrays[name].append(
                values.cumsum(dtype=dtype) if name == "features" else values
            )
    return [np.concatenate(arrays.pop(name)) for name in dtypes]


def _iter_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield each row's shard, distinct features and label."""
    for batch in slice_batches(batches):
        features, offsets = _extract_features(batch["text"])
        shards = batch["shard"].to_pylist()
        labels = batch["toxic"].to_pylist()
        for shard, label, (start, end) in zip(
            shards, labels, pairwise(offsets.tolist())
        ):
            row_features = np.sort(np.append(features[start:end], np.int32(0)))
            yield shard, row_features[run_offsets(row_features)[:-1]].astype(
                np.int64
            ), label


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of each word and the pairs it starts, and per-text offsets."""
    words = tokenize_unicode(texts)
    num_words = len(words.hashes)
    padded_hashes = np.pad(words.hashes, (0, max(_PAIR_DISTANCES)))
    words_remaining = words.offsets[1:][
        offsets_to_parent_indices(words.offsets)
    ] - np.arange(num_words)
    features = np.empty((num_words, 1 + len(_PAIR_DISTANCES)), np.int32)
    features[:, 0] = words.hashes >> (64 - _HALF_BITS)
    for column, distance in enumerate(_PAIR_DISTANCES, 1):
        context_hashes = padded_hashes[distance : distance + num_words] * (
            words_remaining > distance
        )
        pair_hashes = mix64(
            (words.hashes + distance) * GOLDEN_RATIO_64 + context_hashes
        )
        features[:, column] = (pair_hashes >> (64 - _HALF_BITS)) | (1 << _HALF_BITS)
    return features, words.offsets


def _values(features: np.ndarray) -> np.ndarray:
    return np.where(features >> _HALF_BITS, np.float32(_PAIR_VALUE), np.float32(1))
