"""Predict, a day before a market closes, whether its first outcome wins."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import DAY_MS, WEEK_MS, timestamp_literal, add_millis
from oddsmill.operators.temporal import as_of_join
from oddsmill.reports.calibration import get_resolved_cases
from oddsmill.runtime.scratch import materialize, materialize_with_metrics
from oddsmill.sources.stored import TableReader

# How long before market close each input price is sampled.
_LEAD_TIMES_MS = {
    "forecast": DAY_MS,
    "day_before": 2 * DAY_MS,
    "week_before": DAY_MS + WEEK_MS,
}
_CATEGORY_BUCKETS = 16
# Clip prices this far from 0 and 1 to keep their log-odds finite.
_PRICE_MARGIN = 0.005
# Ridge penalty relative to the summed loss. Outweighing it takes about 40 examples at even odds.
_PRIOR_STRENGTH = 10.0


def get_priced_cases(reader: TableReader) -> DataFrame:
    """Return each resolved market's first outcome with its price at each lead time before close."""
    lead_time = F.explode(F.lit(list(_LEAD_TIMES_MS.values()))).alias("lead_ms")
    price_requests = (
        get_resolved_cases(reader).filter("position = 0").select("*", lead_time)
    )
    price_requests = materialize(
        price_requests.withColumn(
            "asked_at", add_millis("closed_time", -F.col("lead_ms"))
        )
    )
    price_aggs = (
        F.max(F.when(F.col("lead_ms") == lead_ms, F.col("price"))).alias(name)
        for name, lead_ms in _LEAD_TIMES_MS.items()
    )
    return (
        as_of_join(price_requests, reader.prices, "outcome_id", "asked_at", "ts")
        .groupBy("market_id", "category", "closed_time", "won")
        .agg(*price_aggs)
        .filter("forecast IS NOT NULL")
    )


def predict_resolution(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2025, 6, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Train on markets closed before `train_before` and predict those closed since.

    The market price is already a strong baseline, so the model only learns corrections to its
    log-odds for over- or underconfidence, recent price changes and category. With little training
    data, predictions stay close to the price. Predicts 0.5 unless the training set has both wins
    and losses.
    """
    is_train = F.col("closed_time") < timestamp_literal(train_before)
    cases, train_metrics = materialize_with_metrics(
        get_priced_cases(TableReader(spark, data_dir)),
        cases=F.count_if(is_train),
        wins=F.count_if(is_train & F.col("won")),
    )
    if 0 < train_metrics["wins"] < train_metrics["cases"]:
        cases = _with_model_inputs(cases)
        regression = GeneralizedLinearRegression(
            family="binomial",
            offsetCol="log_odds",
            fitIntercept=False,
            regParam=_PRIOR_STRENGTH / train_metrics["cases"],
            tol=1e-3,
            predictionCol="probability",
        )
        predictions = regression.fit(cases.filter(is_train)).transform(
            cases.filter(~is_train)
        )
    else:
        predictions = cases.filter(~is_train).withColumn("probability", F.lit(0.5))
    return predictions.select("market_id", "forecast", "won", "probability")


def _with_model_inputs(cases: DataFrame) -> DataFrame:
    clipped_price = F.least(
        F.greatest("forecast", F.lit(_PRICE_MARGIN)), F.lit(1 - _PRICE_MARGIN)
    )
    log_odds = F.log(clipped_price / (1 - clipped_price))

    def price_change_since(earlier_col: str) -> Column:
        return F.coalesce(F.col("forecast") - F.col(earlier_col), F.lit(0.0))

    bucket = F.pmod(F.hash(F.lower(F.trim("category"))), F.lit(_CATEGORY_BUCKETS))
    one_hot = ((bucket == index).cast("double") for index in range(_CATEGORY_BUCKETS))
    features = F.array(
        log_odds,
        price_change_since("day_before"),
        price_change_since("week_before"),
        *one_hot,
    )
    return cases.withColumns(
        {
            "log_odds": log_odds,
            "features": array_to_vector(features),
            "label": F.col("won").cast("double"),
        }
    )
