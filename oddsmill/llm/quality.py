"""Filter out documents whose text statistics are outliers for their language and source.

Each text is represented by a feature vector of transformed statistics. Low-quality documents would
distort the sample mean and covariance, so both are minimum covariance determinant (MCD) estimates,
and outliers are detected by Mahalanobis distance. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.distributions import chi_squared_critical_value
from oddsmill.llm.documents import select_texts, anti_join_on_keys
from oddsmill.llm.robust_covariance import fit_robustly, squared_mahalanobis_distance
from oddsmill.llm.text_statistics import STATISTICS, with_text_statistics
from oddsmill.operators.joins import matching, skew_join
from oddsmill.runtime.scratch import materialize

# Square-root and arcsine transforms stabilize the variance of the rates. Document length must come
# first, as it is also used to scale their sampling variance.
FEATURES = (
    "ln(n_words)",
    "ln(word_chars / n_words)",
    "sqrt((n_stops + n_symbols) / n_words)",
    "asin(sqrt(n_capitals / word_chars))",
    "asin(sqrt(n_digits / word_chars))",
    "asin(sqrt(n_echoed_words / n_words))",
    "asin(sqrt(n_repeat_words / n_words))",
    "asin(sqrt(n_dup_lines / n_lines))",
)

MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

# The strata that a document belongs to, from most to least specific.
_STRATUM_LEVELS = (
    "array(lang, source)",
    "array(lang)",
    "CAST(array() AS array<string>)",
)


def assess_quality(
    docs: DataFrame, *, support: float = 0.6, tail: float = 1e-6, min_group: int = 50
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance`` for each row.

    A text fails the base rules if it has fewer than 10 words (including null and empty texts) or
    more than 20% of its words in repeated passages. It is then rejected, has a null distance, and is
    excluded from fitting. Any other text is kept unless the tail probability of its distance under a
    multivariate normal distribution is below `tail`.

    Rates are noisier in short texts. At the group's typical length, half of a text's variance is
    attributed to sampling noise; for shorter texts, that half scales inversely with the word count.

    Models are fitted per ``lang`` and ``source``, treating null as a regular value, on the fraction
    `support` of each group. A group with fewer than `min_group` documents falls back to its
    language or, if that is also too small, to the whole corpus. Documents tied at the support cutoff
    get fractional weight. Rows with a duplicate or null ``doc_id`` are treated like any other.
    """
    return _assess(docs, support, tail, min_group).drop("row_hash")


def filter_by_quality(
    docs: DataFrame, *, support: float = 0.6, tail: float = 1e-6, min_group: int = 50
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their original columns."""
    rejected = _assess(docs, support, tail, min_group).filter("NOT kept")
    return anti_join_on_keys(docs, _row_hash(), rejected.select("doc_id", "row_hash"))


def _assess(docs: DataFrame, support: float, tail: float, min_group: int) -> DataFrame:
    group_cols = [F.col(name).cast("string") for name in ("lang", "source")]
    doc_stats = with_text_statistics(
        select_texts(docs, *group_cols, _row_hash())
    ).withColumn(
        "base_failed",
        F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )
    features_expr = f"array({', '.join(FEATURES)})"
    doc_stats = materialize(doc_stats).selectExpr(
        "*",
        "struct(lang, source) AS group",
        f"IF(base_failed, NULL, {features_expr}) AS x",
    )
    eligible_docs = doc_stats.filter("NOT base_failed")
    strata = materialize(_assign_strata(eligible_docs, min_group))
    exploded = eligible_docs.selectExpr(
        f"explode(array({', '.join(_STRATUM_LEVELS)})) AS stratum", "x"
    )
    training_rows = materialize(matching(exploded, strata, ["stratum"]))
    estimates = fit_robustly(training_rows, len(FEATURES), support)
    group_estimates = materialize(skew_join(strata, estimates, ["stratum"], "inner"))
    max_distance = math.sqrt(chi_squared_critical_value(tail, len(FEATURES)))
    squared_distance = squared_mahalanobis_distance(len(FEATURES)) * F.expr(
        "least(1, 2 / (1 + exp(center[0] - x[0])))"
    )
    return (
        skew_join(doc_stats, group_estimates, ["group"], "left")
        .withColumn("distance", F.round(F.sqrt(squared_distance), 6))
        .withColumn("kept", F.coalesce(F.col("distance") <= max_distance, F.lit(False)))
        .select("doc_id", *STATISTICS, "base_failed", "kept", "distance", "row_hash")
    )


def _assign_strata(eligible_docs: DataFrame, min_group: int) -> DataFrame:
    """Assign each ``group`` to its most specific ``stratum`` that has enough documents."""
    group_counts = (
        eligible_docs.groupBy("lang", "source")
        .count()
        .withColumn("language", F.struct("lang"))
    )
    language_counts = group_counts.groupBy("language").agg(
        F.sum("count").alias("in_language")
    )
    group_level, language_level, corpus_level = _STRATUM_LEVELS
    return skew_join(group_counts, language_counts, ["language"], "inner").selectExpr(
        "struct(lang, source) AS group",
        f"""CASE WHEN count >= {min_group} THEN {group_level}
                 WHEN in_language >= {min_group} THEN {language_level} ELSE {corpus_level} END AS stratum""",
    )


def _row_hash() -> Column:
    """Return a hash that distinguishes rows that share a ``doc_id`` but may be assessed differently."""
    return F.xxhash64("text", "lang", F.isnull("lang"), "source").alias("row_hash")
