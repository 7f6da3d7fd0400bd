"""LDA topic modeling of event comments.

Individual comments are too short to train on, so each event's comments form one document,
represented only as word counts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmill.operators.joins import skew_join
from oddsmill.runtime.scratch import materialize, materialize_with_metrics
from oddsmill.runtime.session import map_concurrently
from oddsmill.sources.stored import TableReader

# Hash buckets per vocabulary word, and the maximum size of the feature vector.
_PLACES_PER_WORD, MAX_WIDTH = 8, 1 << 17
# A fit converges when doubling the iterations improves log likelihood by less than this fraction.
TOLERANCE = 0.01

_URL_PATTERN = r"https?://\S+"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]+"
_MIN_WORD_COUNT = 5
# Words spread evenly across events have a dispersion near 1 and carry no topic information.
_MIN_DISPERSION = 2.0
_NUM_TOP_WORDS = 8
# LDA can converge to a poor local optimum, so pick the best of several short random restarts.
_STARTS, _START_ITERATIONS = 3, 10


class _FitResult(NamedTuple):
    likelihood: float
    seed: int
    iterations: int
    model: LDAModel


def comment_topics(
    spark: SparkSession, data_dir: str, topics: int = 10, seed: int = 0
) -> DataFrame:
    """Fit LDA on all comments and return each stored event's topic distribution.

    There is one row per event and topic, and an event's shares sum to 1. ``top_words``
    describes the topic. ``topical_words`` counts the event's occurrences of vocabulary words;
    an event with none gets a uniform distribution.
    """
    reader = TableReader(spark, data_dir)
    word_counts = materialize(count_words_by_event(reader.comments))
    vocabulary, metrics = materialize_with_metrics(
        topical_words(word_counts), words=F.count("*")
    )
    # Log-scale the weights so that one busy event cannot dominate the topics.
    term_counts = skew_join(word_counts, vocabulary, ["word"], "left_semi").withColumn(
        "weight", F.expr("int(log2(uses)) + 1")
    )
    documents = materialize(
        _vectors(term_counts, min(_PLACES_PER_WORD * metrics["words"] + 1, MAX_WIDTH))
    )
    uniform_distribution = F.array_repeat(F.lit(1 / topics), topics)
    distributions = documents.withColumn("mix", uniform_distribution)
    if metrics["words"]:
        inferred = _fit_until_converged(documents, topics, seed).transform(documents)
        distributions = inferred.withColumn("mix", vector_to_array("topicDistribution"))
    distributions = materialize(
        distributions.select("event_id", "topical_words", "mix")
    )

    share = F.posexplode(F.coalesce("mix", uniform_distribution)).alias(
        "topic", "share"
    )
    topic_shares = reader.events.join(distributions, "event_id", "left").select(
        "*", share
    )
    return skew_join(
        topic_shares, _get_top_words(term_counts, distributions), ["topic"], "left"
    ).select(
        "event_id",
        "topic",
        "share",
        F.coalesce("top_words", F.lit("")).alias("top_words"),
        "title",
        F.coalesce("topical_words", F.lit(0)).alias("topical_words"),
    )


def count_words_by_event(comments: DataFrame) -> DataFrame:
    """Count the comments containing each word, per event."""
    text = F.regexp_replace(F.lower("body"), _URL_PATTERN, " ")
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
    event_words = comments.select("event_id", F.explode(words).alias("word"))
    return event_words.groupBy("event_id", "word").agg(F.count("*").alias("uses"))


def topical_words(word_counts: DataFrame) -> DataFrame:
    """Return each ``word`` whose usage is concentrated in a subset of events.

    A word's dispersion is its chi-square statistic across events, divided by the event count.
    Filtering on it needs no stop word list, so it handles any language and site-specific filler.
    """
    document_lengths, metrics = materialize_with_metrics(
        word_counts.groupBy("event_id").agg(F.sum("uses").alias("length")),
        events=F.count("*"),
        words=F.sum("length"),
    )
    frequency = F.sum("uses")
    chi_square = (
        F.sum(F.pow("uses", 2) / F.col("length")) * (metrics["words"] or 0) / frequency
        - frequency
    )
    is_topical = (frequency >= _MIN_WORD_COUNT) & (
        chi_square >= _MIN_DISPERSION * metrics["events"]
    )
    return (
        skew_join(word_counts, document_lengths, ["event_id"], "inner")
        .groupBy("word")
        .agg(is_topical.alias("is_topical"))
        .filter("is_topical")
        .select("word")
    )


def _vectors(term_counts: DataFrame, num_features: int) -> DataFrame:
    """Build each event's ``features`` vector, merging words per hash bucket to bound row size."""
    term = F.xxhash64("word")
    buckets = term_counts.groupBy(
        "event_id", F.pmod(F.hash(term), F.lit(num_features))
    ).agg(F.min(term).alias("term"), F.sum("uses").alias("uses"))
    documents = buckets.groupBy("event_id").agg(
        F.sum("uses").alias("topical_words"),
        F.expr("flatten(collect_list(array_repeat(term, int(log2(uses)) + 1)))").alias(
            "terms"
        ),
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(documents).drop("terms")


def _fit_until_converged(documents: DataFrame, topics: int, seed: int) -> LDAModel:
    """Fit LDA with several seeds, then keep doubling the best run's iterations until convergence.

    MLlib cannot resume a fit, so each run starts from scratch.
    """

    def fit(run_seed: int, iterations: int = _START_ITERATIONS) -> _FitResult:
        lda = LDA(
            k=topics,
            maxIter=iterations,
            subsamplingRate=1.0,
            learningOffset=1.0,
            seed=run_seed,
        )
        model = lda.fit(documents)
        return _FitResult(model.logLikelihood(documents), run_seed, iterations, model)

    best = max(
        map_concurrently(documents.sparkSession, fit, range(seed, seed + _STARTS))
    )
    while True:
        refit = fit(best.seed, 2 * best.iterations)
        if refit.likelihood - best.likelihood < TOLERANCE * abs(best.likelihood):
            return max(best, refit).model
        best = refit


def _get_top_words(term_counts: DataFrame, distributions: DataFrame) -> DataFrame:
    """Return the top words for each ``topic``, weighted by the topic's share of each event."""
    weights = (
        skew_join(term_counts, distributions, ["event_id"], "inner")
        .select("word", "weight", F.posexplode("mix").alias("topic", "share"))
        .groupBy("topic", "word")
        .agg(F.round(F.sum(F.col("weight") * F.col("share")), 6).alias("weight"))
    )
    rank_window = Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    return (
        weights.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= _NUM_TOP_WORDS)
        .groupBy("topic")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(rank, word))).word, ' ') top_words"
            )
        )
    )
