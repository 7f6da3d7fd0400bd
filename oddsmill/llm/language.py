"""Span-level language identification.

Candidate languages for each word are filtered by its Unicode script, then scored with naive Bayes
over the whole word and its character n-grams. Viterbi decoding assigns a language to every word
with a fixed penalty per language switch, so a name or loanword takes the language of its sentence
while a quoted passage gets its own span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from oddsmill.llm.documents import select_texts
from oddsmill.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    sum_arrays,
)
from oddsmill.llm.words import (
    SPACE,
    TokenizedTexts,
    build_code_point_mask,
    tokenize_unicode,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
# The model stores one weight per language and feature hash bucket, so these two limits cap its
# size at 128 MB.
MAX_LANGUAGES, BUCKETS = 256, 1 << 17

# Recognized Unicode scripts. Letters from all other scripts share one extra script ID.
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Gurmukhi",
    "Gujarati",
    "Oriya",
    "Tamil",
    "Telugu",
    "Kannada",
    "Malayalam",
    "Sinhala",
    "Thai",
    "Lao",
    "Tibetan",
    "Myanmar",
    "Georgian",
    "Hangul",
    "Ethiopic",
    "Khmer",
    "Hiragana",
    "Katakana",
    "Han",
)
# A language is considered to use a script if at least this fraction of its training words do.
_SCRIPT_SHARE = 0.02
_NUM_SCRIPT_IDS = len(SCRIPTS) + 2
_MAX_NGRAM_LENGTH = 4
# The cap on how much one word can lower a language's score, and the penalty for a script mismatch.
_MOST_EVIDENCE, _RULED_OUT = 5.0, 1000.0
# Limit on text size times language count per Viterbi pass, which keeps each array near 20 MB.
_VITERBI_CELLS = 24 << 20
_SPANS_TYPE = "array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    """Language labels, in descending order of training word count."""
    log_chances: np.ndarray
    """Feature log probabilities, indexed by bucket and language."""
    writes: np.ndarray
    """Boolean mask of the scripts each language uses, indexed by script and language."""


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a naive Bayes model on all rows with a non-null ``lang``, including duplicates."""
    labelled_df = select_texts(docs, F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    languages = [
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model has room for {MAX_LANGUAGES} languages")

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(BUCKETS + _NUM_SCRIPT_IDS))
        for batch in slice_batches(batches, 2 << 20):
            labels = batch["lang"].to_numpy(zero_copy_only=False)
            for lang in set(labels):
                totals[lang] += _count_features(batch["text"].filter(labels == lang))
        for lang, counts in totals.items():
            yield {"lang": [lang], "counts": [counts.tobytes()]}

    totals_df = sum_arrays(
        map_partitions(
            labelled_df, count_partition_features, "lang string, counts binary"
        ),
        "lang",
    )
    totals = {row.lang: np.frombuffer(row.counts) for row in totals_df.collect()}
    languages.sort(key=lambda lang: (-totals[lang][BUCKETS:].sum(), lang))
    counts = (
        np.array([totals[lang] for lang in languages])
        .reshape(-1, BUCKETS + _NUM_SCRIPT_IDS)
        .T
    )
    feature_counts = counts[:BUCKETS]
    script_counts = counts[BUCKETS:]
    # Smooth towards the background distribution so that features unseen in training are neutral.
    frequencies = feature_counts / np.maximum(feature_counts.sum(axis=0), 1)
    background = (
        frequencies.sum(axis=1, keepdims=True) / max(len(languages), 1) + 1 / BUCKETS
    )
    uses_script = script_counts >= np.maximum(
        _SCRIPT_SHARE * script_counts.sum(axis=0), 1
    )
    return LanguageModel(
        languages,
        np.log(frequencies + 0.01 * background).astype(np.float32),
        uses_script,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the language ``spans`` for each row.

    Each span has a ``start`` and an exclusive ``end`` in code points, and a ``lang``. ``lang_pred``
    is the language whose spans cover the most letters; ties go to the one with more training words.
    ``score`` is the expected fraction of letters in that language.

    The result is ``und`` with score 0 and no spans if the text is null or has no letters, or if the
    model has no languages. For a script that no language uses, all languages remain candidates.
    Rows with a duplicate or null ``doc_id`` are processed like any other.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            **_identify_batch(batch, broadcast_model.value, switch_penalty),
        }

    if not model.languages:
        return select_texts(docs).selectExpr(
            "doc_id",
            f"'{UNDETERMINED}' lang_pred",
            "0D score",
            f"CAST(array() AS {_SPANS_TYPE}) spans",
        )
    schema = f"doc_id long, lang_pred string, score double, spans {_SPANS_TYPE}"
    slice_bytes = _VITERBI_CELLS // max(len(model.languages), 4)
    return map_slices(select_texts(docs), identify, schema, slice_bytes)


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the labels that maximize total score minus switch penalties for a batch of texts.

    `scores` has one row per word. Texts are decoded in lockstep, sorted longest first so that the
    active ones always form a prefix. Ties keep the current label, or else use the lowest one.
    """
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(active_counts)
    text_indices = offsets_to_parent_indices(offsets)
    positions = (
        step_offsets[np.arange(len(text_indices)) - offsets[text_indices]]
        + ranks[text_indices]
    )
    # For each step and text, the score of the best path to each label relative to the overall best.
    path_scores = np.empty_like(scores)
    path_scores[positions] = scores
    steps = list(zip(step_offsets.tolist(), active_counts.tolist()))
    previous = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for start, count in steps:
        current = path_scores[start : start + count]
        current += np.maximum(previous[:count], -penalty)
        current -= current.max(axis=1, keepdims=True)
        previous = current
    labels = path_scores.argmax(axis=1)
    keep_label = path_scores >= -penalty
    rows = np.arange(len(labels))
    next_labels = labels[:0]
    for start, count in reversed(steps):
        continuing = slice(start, start + len(next_labels))
        np.copyto(
            labels[continuing],
            next_labels,
            where=keep_label[rows[continuing], next_labels],
        )
        next_labels = labels[start : start + count]
    return labels[positions]


def _identify_batch(
    batch: pa.RecordBatch, model: LanguageModel, penalty: float
) -> Columns:
    scored_slices = [
        _score_words(batch_slice["text"], model)
        for batch_slice in slice_batches([batch])
    ]
    scores, starts, ends, word_counts = map(np.concatenate, zip(*scored_slices))
    offsets = lengths_to_offsets(word_counts)
    labels = viterbi(scores, offsets, penalty)
    text_indices = offsets_to_parent_indices(offsets)

    span_offsets = run_offsets(text_indices * len(model.languages) + labels)
    first_words = span_offsets[:-1]
    span_text_indices = text_indices[span_offsets[:-1]]
    letter_counts = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
    span_scores = np.add.reduceat(scores, first_words, dtype=np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    assigned_letters, expected_letters = np.zeros(
        (2, batch.num_rows, len(model.languages))
    )
    np.add.at(assigned_letters, (span_text_indices, labels[first_words]), letter_counts)
    np.add.at(
        expected_letters,
        span_text_indices,
        likelihoods * (letter_counts / likelihoods.sum(axis=1))[:, None],
    )
    predictions = assigned_letters.argmax(axis=1)
    confidence = expected_letters[
        np.arange(len(predictions)), predictions
    ] / np.maximum(assigned_letters.sum(axis=1), 1)

    languages = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [
            starts[first_words],
            ends[span_offsets[1:] - 1],
            languages.take(labels[first_words]),
        ],
        ["start", "end", "lang"],
    )
    return {
        "lang_pred": languages.take(
            np.where(word_counts > 0, predictions, len(model.languages))
        ),
        "score": confidence.round(6),
        "spans": pa.ListArray.from_arrays(np.searchsorted(first_words, offsets), spans),
    }


def _score_words(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Score words containing a letter; return their scores, starts, ends and count per text."""
    words = tokenize_unicode(texts)
    distinct_words = _DistinctWords(words)
    scores = np.zeros((len(distinct_words.scripts), len(model.languages)), np.float32)
    for buckets, offsets in distinct_words.features():
        nonempty = np.flatnonzero(np.diff(offsets))
        scores[nonempty] += np.add.reduceat(
            model.log_chances.take(buckets, 0), offsets[nonempty]
        )
    # Scale down because overlapping n-grams count each character several times.
    scores /= _MAX_NGRAM_LENGTH
    candidates = (model.writes | ~model.writes.any(axis=1, keepdims=True))[
        distinct_words.scripts
    ]
    scores -= np.where(candidates, scores, -np.inf).max(axis=1, keepdims=True)
    scores = np.where(candidates, np.maximum(scores, -_MOST_EVIDENCE), -_RULED_OUT)

    valid_indices = np.flatnonzero(distinct_words.scripts[distinct_words.of_word])
    word_counts = np.diff(np.searchsorted(valid_indices, words.offsets))
    text_starts = np.repeat(words.text_starts[:-1], word_counts)
    starts, ends = (
        (positions[valid_indices] - text_starts).astype(np.int32)
        for positions in (words.starts, words.ends)
    )
    return (
        scores.take(distinct_words.of_word[valid_indices], 0),
        starts,
        ends,
        word_counts,
    )


def _count_features(texts: pa.Array) -> np.ndarray:
    """Return feature bucket counts followed by script counts, over words containing a letter."""
    distinct_words = _DistinctWords(tokenize_unicode(texts))
    word_counts = np.bincount(distinct_words.of_word) * (distinct_words.scripts > 0)
    feature_counts = sum(
        np.bincount(buckets, np.repeat(word_counts, np.diff(offsets)), BUCKETS)
        for buckets, offsets in distinct_words.features()
    )
    return np.concatenate(
        [
            feature_counts,
            np.bincount(distinct_words.scripts, word_counts, _NUM_SCRIPT_IDS),
        ]
    )


class _DistinctWords:
    """The deduplicated words of a batch, each padded with a space on both sides."""

    def __init__(self, words: TokenizedTexts):
        encoded = pa.array(words.hashes).dictionary_encode()
        self._hashes = encoded.dictionary.to_numpy()
        self.of_word = encoded.indices.to_numpy()
        representatives = np.empty(len(self._hashes), np.int64)
        representatives[self.of_word] = np.arange(len(self.of_word))
        lengths = words.ends[representatives] - words.starts[representatives] + 2
        padded = np.pad(words.units, 1, constant_values=SPACE)
        self._units = padded[concat_ranges(words.starts[representatives], lengths)]
        self._offsets = lengths_to_offsets(lengths)
        self.scripts = np.maximum.reduceat(
            _build_script_lookup()[self._units], self._offsets[:-1]
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hash buckets and per-word offsets for whole words, then for each n-gram length."""
        yield self._hashes.view(np.int64) & (BUCKETS - 1), np.arange(len(self._offsets))
        rolling_hashes = np.ones(len(self._units) + 1, np.uint64)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            rolling_hashes = (
                rolling_hashes[:-1] * GOLDEN_RATIO_64 + self._units[length - 1 :]
            )
            counts = np.maximum(np.diff(self._offsets) - length + 1, 0)
            hashes = mix64(rolling_hashes[concat_ranges(self._offsets[:-1], counts)])
            yield hashes.view(np.int64) & (BUCKETS - 1), lengths_to_offsets(counts)


@cache
def _build_script_lookup() -> np.ndarray:
    """Map code points to script IDs: 0 for non-letters, 1 for unlisted scripts, else 2 and up."""
    is_letter = build_code_point_mask(r"\p{L}")
    script_ids = is_letter.astype(np.uint8)
    for script_id, script in enumerate(SCRIPTS, 2):
        script_ids[is_letter & build_code_point_mask(rf"\p{{{script}}}")] = script_id
    return script_ids
