"""Detect credentials in text using regex patterns and randomness tests.

A key is drawn at random from the alphabet of an encoding; words, names and paths are not. Every
long sequence of key characters is tested against the narrowest encoding that fits it, using a
chi-squared uniformity test, a runs test and a serial correlation test. Each test has two variants:
a general one for any structure, and one targeting word-like structure. Together they give a
structure score, measured in standard deviations of a random string's score.

Passing the tests does not make a string a key, since a short name may pass by chance. The strings
that clearly fail are therefore used to estimate the score distribution of non-secret strings in
this corpus, per encoding and length bucket. With that as the null distribution, the
Benjamini-Hochberg procedure selects which passing strings to report, keeping the expected fraction
of false positives within the false discovery rate.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate, pairwise
from statistics import NormalDist, fmean, pstdev
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.distributions import chi_squared_sf, normal_two_sided_p_value
from oddsmill.llm.documents import select_texts
from oddsmill.llm.tasks import Columns, map_slices
from oddsmill.runtime.scratch import materialize

FALSE_DISCOVERY_RATE = 0.01
# Shorter strings are indistinguishable from words; ones with fewer bits are serial or card numbers.
MIN_CHARACTERS, MIN_BITS = 20, 80


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. Its capture `group` must have at least `least` characters."""

    kind: str
    expression: str
    group: int
    least: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", group=0, least=20),
    SecretPattern("hex", r"[0-9a-f]{24,}", group=0, least=24),
)


# Latin letters, grouped by their role and frequency in words.
_VOWELS = "aeiou"
_COMMON_LETTERS = "etaoinsrlcd"
_LESS_COMMON_LETTERS = "humpgfby"


class Encoding:
    """An encoding alphabet, defined by its character classes."""

    def __init__(self, name: str, *classes: str):
        self.name, self.classes = name, classes
        self.values = {
            character: value for value, character in enumerate("".join(classes))
        }
        self.commonness = self._standardized(_character_frequency_score)
        self.case = self._standardized(str.islower)
        self.sound = self._standardized(
            lambda character: 5 * (character.lower() in _VOWELS) - character.isalpha()
        )

    def _standardized(self, score_func: Callable[[str], float]) -> dict[str, float]:
        """Return each character's z-score, or all zeros if the raw scores are equal."""
        scores = [float(score_func(character)) for character in self.values]
        mean, stddev = fmean(scores), pstdev(scores) or 1
        return {
            character: (score - mean) / stddev
            for character, score in zip(self.values, scores)
        }


def _character_frequency_score(character: str) -> int:
    """Roughly score how much more frequent a character is in words and names than in keys."""
    lower = character.lower()
    letter_score = 2 * (lower in _COMMON_LETTERS) + (lower in _LESS_COMMON_LETTERS)
    return letter_score + 2 * character.islower() + 3 * (character in "-_")


# Ordered from the narrowest alphabet to the widest.
ENCODINGS = (
    Encoding("decimal", digits),
    Encoding("hex", digits, "abcdef"),
    Encoding("hex", digits, "ABCDEF"),
    Encoding("base32", ascii_uppercase, "234567"),
    Encoding("base36", digits, ascii_lowercase),
    Encoding("base36", digits, ascii_uppercase),
    BASE62 := Encoding("base62", digits, ascii_uppercase, ascii_lowercase),
    Encoding("base64", ascii_uppercase, ascii_lowercase, digits + "+/"),
    Encoding("base64url", ascii_uppercase, ascii_lowercase, digits + "-_"),
)

_CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_CHARACTERS},}}"
_PATH_SEGMENT_PATTERN = re.compile(rf"[A-Za-z0-9_-]{{{MIN_CHARACTERS},}}")
# Structure scores are quantized in steps of 0.05 standard deviations and capped at a score of 20. A
# score of 3 or more, which 1 in 400 random strings reaches, marks a string as clearly non-random.
STEPS_PER_UNIT = 20
_ORDINARY_STEP = 3 * STEPS_PER_UNIT
_LAST_STEP = 20 * STEPS_PER_UNIT
_NORMAL = NormalDist()
# The median of the maximum of two standard normal scores.
_RANDOM_MEDIAN_STEP = round(_NORMAL.inv_cdf(0.5**0.5) * STEPS_PER_UNIT)
_SPAN_FIELDS = "start: long, end: long, kind: string"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of (``start``, ``end``, ``kind``).

    Offsets are in code points, and ``end`` is exclusive. The kind is either one from
    `SECRET_PATTERNS`, where the span covers the whole match, or ``random_`` plus an encoding name.
    Spans are sorted by start, then by kind in that order. A random string inside a pattern match is
    not reported again. Null or empty text yields an empty array. Rows with a duplicate or null
    ``doc_id`` are scanned like any other. `false_discovery_rate` applies to the distinct random
    strings of each encoding and length bucket. Where keys are rare among names of similar length,
    controlling it reduces recall.
    """
    candidates_type = f"array<struct<{_SPAN_FIELDS}, step: int, digest: long>>"
    schema = (
        f"doc_id long, matches array<struct<{_SPAN_FIELDS}>>, tested {candidates_type}"
    )
    scanned_df = materialize(map_slices(select_texts(docs), _scan_batch, schema))
    # The driver collects at most one row per encoding, power-of-two length bucket and step.
    counts_df = (
        scanned_df.select(F.explode("tested").alias("string"))
        .groupBy(_stratum(F.col("string")), "string.step")
        .agg(F.count_distinct("string.digest"))
    )
    histograms: dict[str, Counter[int]] = defaultdict(Counter)
    for stratum, step, count in counts_df.collect():
        histograms[stratum][step] = count
    cutoffs = [
        benjamini_hochberg_cutoff(histogram, false_discovery_rate)
        for histogram in histograms.values()
    ]
    cutoff_by_stratum = F.map_from_arrays(F.lit(list(histograms)), F.lit(cutoffs)).cast(
        "map<string,int>"
    )

    def is_new_secret(candidate: Column) -> Column:
        is_matched = F.exists(
            "matches", lambda m: (m.start <= candidate.start) & (candidate.end <= m.end)
        )
        return (candidate.step < cutoff_by_stratum[_stratum(candidate)]) & ~is_matched

    random_spans = F.transform(
        F.filter("tested", is_new_secret), lambda s: s.dropFields("step", "digest")
    )
    # The sort is stable, so spans with the same start stay ordered by kind.
    secrets = F.array_sort(
        F.concat("matches", random_spans),
        lambda left, right: F.sign(left.start - right.start).cast("int"),
    )
    return scanned_df.select("doc_id", secrets.alias("secrets"))


def benjamini_hochberg_cutoff(
    histogram: Counter[int], false_discovery_rate: float
) -> int:
    """Return the exclusive Benjamini-Hochberg cutoff for a histogram of quantized structure scores.

    Half of all keys score below the median for random strings, which bounds the number of keys. The
    remaining strings are non-secrets. Their lower tail is modeled as a normal distribution fitted
    to their median and first decile, and no narrower than the score's own sampling variation.
    """
    steps = sorted(histogram)
    cumulative_counts = list(accumulate(histogram[step] for step in steps))

    def count_below(step: int) -> int:
        return [0, *cumulative_counts][bisect_left(steps, step)]

    lower_half_count = count_below(_RANDOM_MEDIAN_STEP) + 1
    max_secrets = min(
        count_below(_ORDINARY_STEP),
        2 * (lower_half_count + 2 * math.sqrt(lower_half_count)),
    )
    if not (num_non_secrets := cumulative_counts[-1] - max_secrets):
        return _ORDINARY_STEP
    decile, median = (
        steps[bisect_left(cumulative_counts, max_secrets + q * num_non_secrets)]
        for q in (0.1, 0.5)
    )
    null_dist = NormalDist(
        median, max((decile - median) / _NORMAL.inv_cdf(0.1), STEPS_PER_UNIT)
    )
    valid_cutoffs = (
        step + 1
        for step, num_reported in zip(steps, cumulative_counts)
        if num_reported <= max_secrets
        and num_non_secrets * null_dist.cdf(step + 1)
        <= false_discovery_rate * num_reported
    )
    return max(valid_cutoffs, default=steps[0])


def infer_encoding(candidate: str) -> Encoding | None:
    """Return the narrowest matching encoding. No encoding is letters-only, so those use base62."""
    if candidate.isalpha():
        return BASE62
    characters = set(candidate)
    return next(
        (encoding for encoding in ENCODINGS if characters <= encoding.values.keys()),
        None,
    )


def structure_score(candidate: str, encoding: Encoding) -> float:
    """Return the larger of the z-scores from the word-likeness and general randomness tests."""
    p_value = min(max(randomness_p_value(candidate, encoding), 1e-300), 0.999)
    return max(word_likeness_score(candidate, encoding), -_NORMAL.inv_cdf(p_value))


def word_likeness_score(candidate: str, encoding: Encoding) -> float:
    """Combine the word-likeness tests into one score that is standard normal for a random string.

    They measure the chi-squared component that favours common characters, the deficit in same-case
    runs, and the negative serial correlation of vowels. The first is the most informative.
    """

    def score_serial_correlation(scores: Mapping[str, float]) -> float:
        products = (scores[left] * scores[right] for left, right in pairwise(candidate))
        return sum(products) / math.sqrt(len(candidate) - 1)

    frequency_z = sum(map(encoding.commonness.get, candidate)) / math.sqrt(
        len(candidate)
    )
    return (
        3 * frequency_z
        + score_serial_correlation(encoding.case)
        - score_serial_correlation(encoding.sound)
    ) / math.sqrt(11)


def randomness_p_value(candidate: str, encoding: Encoding) -> float:
    """Combine the p-values of the general randomness tests using Fisher's method."""
    p_values = [
        *_run_uniformity_tests(candidate, encoding),
        *_run_independence_tests(candidate, encoding),
    ]
    fisher_statistic = -2 * sum(math.log(max(p_value, 1e-300)) for p_value in p_values)
    return chi_squared_sf(fisher_statistic, 2 * len(p_values))


def _run_uniformity_tests(candidate: str, encoding: Encoding) -> Iterator[float]:
    """Yield independent Pearson chi-squared p-values within and between character classes."""
    counts = Counter(candidate)
    expected = len(candidate) / len(encoding.values)
    total_chi2 = sum(count**2 for count in counts.values()) / expected - len(candidate)
    between_chi2 = -len(candidate) + sum(
        sum(
            count for character, count in counts.items() if character in character_class
        )
        ** 2
        / (expected * len(character_class))
        for character_class in encoding.classes
    )
    yield chi_squared_sf(
        total_chi2 - between_chi2, len(encoding.values) - len(encoding.classes)
    )
    if len(encoding.classes) > 1:
        yield chi_squared_sf(between_chi2, len(encoding.classes) - 1)


def _run_independence_tests(candidate: str, encoding: Encoding) -> Iterator[float]:
    """Yield p-values for a runs test on alphabet halves and for the residual serial correlation."""
    alphabet_size = len(encoding.values)
    num_pairs = len(candidate) - 1
    stddev = math.sqrt((alphabet_size**2 - 1) / 12)
    scores = [
        (encoding.values[character] - (alphabet_size - 1) / 2) / stddev
        for character in candidate
    ]
    products = [left * right for left, right in pairwise(scores)]
    runs_z = (num_pairs - 2 * sum(product < 0 for product in products)) / math.sqrt(
        num_pairs
    )
    serial_z = sum(products) / math.sqrt(num_pairs)
    correlation = (alphabet_size / 4 / stddev) ** 2
    yield normal_two_sided_p_value(runs_z)
    yield normal_two_sided_p_value(
        (serial_z - correlation * runs_z) / math.sqrt(1 - correlation**2)
    )


def _scan_batch(batch: pa.RecordBatch) -> Columns:
    def iter_matches(regex: str) -> Iterator[tuple[int, re.Match]]:
        """Prefilter rows with Arrow's faster regex engine, then locate matches with Python's."""
        has_match = pc.match_substring_regex(batch["text"], regex)
        for row in pc.indices_nonzero(has_match).to_pylist():
            for match in re.finditer(regex, batch["text"][row].as_py(), re.ASCII):
                yield row, match

    matches = [[] for _ in range(batch.num_rows)]
    candidates = [[] for _ in range(batch.num_rows)]
    for pattern in SECRET_PATTERNS:
        for row, match in iter_matches(pattern.expression):
            if len(match[pattern.group]) >= pattern.least:
                matches[row].append((*match.span(), pattern.kind))
    for row, candidate in iter_matches(_CANDIDATE_PATTERN):
        candidates[row] += _score_candidate(candidate)
    return {"doc_id": batch["doc_id"], "matches": matches, "tested": candidates}


def _score_candidate(candidate: re.Match) -> list[tuple[int, int, str, int, int]]:
    """Score the whole candidate, or its long path segments (if any) when clearly non-random."""

    def score_match(match: re.Match) -> Iterator[tuple[int, int, str, int, int]]:
        encoding = infer_encoding(match[0])
        if encoding and len(match[0]) * math.log2(len(encoding.values)) >= MIN_BITS:
            step = min(
                math.floor(structure_score(match[0], encoding) * STEPS_PER_UNIT),
                _LAST_STEP,
            )
            digest = xxhash.xxh3_64_intdigest(match[0].encode()) >> 1
            yield *match.span(), f"random_{encoding.name}", step, digest

    full_match_results = list(score_match(candidate))
    if "/" not in candidate[0] or any(
        step < _ORDINARY_STEP for *_, step, _ in full_match_results
    ):
        return full_match_results
    segments = _PATH_SEGMENT_PATTERN.finditer(candidate.string, *candidate.span())
    return [
        result for segment in segments for result in score_match(segment)
    ] or full_match_results


def _stratum(candidate: Column) -> Column:
    return F.concat_ws(
        " ", candidate.kind, F.floor(F.log2(candidate.end - candidate.start))
    )
