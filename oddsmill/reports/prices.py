"""Reports on outcome price series.

Prices can be heavily skewed toward one outcome, so no step here sorts a whole series. Points are
pre-aggregated by day or hour, and windows that span a series run over those aggregates.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmill.functions.times import (
    DAY_MS,
    DEFAULT_RUN_TIME,
    HOUR_MS,
    MINUTE_MS,
    WEEK_MS,
    bucket_start,
    millis_between,
    add_millis,
    utc_day,
)
from oddsmill.operators.joins import prefilter_by_keys, skew_join
from oddsmill.operators.ordered import CHUNK_COLUMN, split_into_chunks
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.stored import TableReader
from oddsmill.sources.tables import PRICES

# Trailing intervals offered by the site, in addition to 'max' for the full series.
INTERVALS_MS = {
    "1m": MINUTE_MS,
    "1h": HOUR_MS,
    "6h": 6 * HOUR_MS,
    "1d": DAY_MS,
    "1w": WEEK_MS,
}


def resample(prices: DataFrame, bucket_ms: int) -> DataFrame:
    """Return the last price point and the point count per outcome and non-empty time bucket."""
    return prices.groupBy(
        "outcome_id", bucket_start("ts", bucket_ms).alias("bucket_start")
    ).agg(
        F.max("ts").alias("last_ts"),
        F.max_by("price", "ts").alias("price"),
        F.count("*").alias("points"),
    )


def resample_prices(
    spark: SparkSession, data_dir: str, fidelity_minutes: int = 60
) -> DataFrame:
    """Downsample each price series to the last price per bucket. Empty buckets are not filled."""
    if fidelity_minutes < 1:
        raise ValueError("fidelity_minutes must be at least 1")
    return resample(TableReader(spark, data_dir).prices, fidelity_minutes * MINUTE_MS)


def price_lookback(
    spark: SparkSession,
    data_dir: str,
    days: float = 30,
    until: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Return `days` days of prices up to `until` (bounds inclusive), with token and market IDs."""
    reader = TableReader(spark, data_dir)
    reader.snapshot.require([PRICES])
    start = until - timedelta(days=days)
    end = until + timedelta(milliseconds=1)
    recent_prices = reader.snapshot.read_between(PRICES, start, end).drop("seq")
    outcomes = reader.outcomes.select(
        "outcome_id", "token_id", "market_id", "outcome_text"
    )
    return skew_join(recent_prices, outcomes, ["outcome_id"], "left")


def outcome_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outcome with its market and its series' time span, price range and max gap."""
    reader = TableReader(spark, data_dir)
    chunked = split_into_chunks(
        reader.prices.withColumn("day", utc_day("ts")), ["outcome_id", "day"], ["ts"]
    )
    chunk_keys = ["outcome_id", "day", CHUNK_COLUMN]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy("ts")
    chunk_stats = (
        chunked.rows.withColumn(
            "gap", millis_between(F.lag("ts").over(chunk_window), "ts")
        )
        .groupBy(*chunk_keys)
        .agg(
            F.count("*").alias("points"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by("price", "ts").alias("last_price"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.max("gap").alias("gap"),
        )
    )
    outcome_window = Window.partitionBy("outcome_id").orderBy("first_ts")
    inter_chunk_gap = millis_between(F.lag("last_ts").over(outcome_window), "first_ts")
    series_stats = (
        chunk_stats.withColumn("gap", F.greatest("gap", inter_chunk_gap))
        .groupBy("outcome_id")
        .agg(
            F.sum("points").alias("points"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max_by("last_price", "last_ts").alias("last_price"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.max("gap").alias("longest_gap_ms"),
        )
    )
    questions = reader.markets.select("market_id", "question")
    outcomes = skew_join(reader.outcomes, questions, ["market_id"], "left")
    return (
        outcomes.select("outcome_id", "market_id", "outcome_text", "question")
        .join(series_stats, "outcome_id", "left")
        .fillna({"points": 0})
    )


def trailing_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each price series over trailing intervals that end at its own latest point."""
    prices = TableReader(spark, data_dir).prices

    def summarize_interval(name: str, in_interval: Column) -> Column:
        ts = F.when(in_interval, F.col("ts"))
        price = F.when(in_interval, F.col("price"))
        return F.struct(
            F.lit(name).alias("interval_name"),
            F.count(ts).alias("points"),
            F.min_by("price", ts).alias("first_price"),
            F.max_by("price", ts).alias("last_price"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
        )

    full_summary = summarize_interval("max", F.lit(True)).alias("whole")
    series_stats = materialize(
        prices.groupBy("outcome_id").agg(F.max("ts").alias("end_ts"), full_summary)
    )
    # Prefilter to each series' last days so that only those points are shuffled for the join.
    days_back = F.explode(
        F.sequence(F.lit(0), F.lit(max(INTERVALS_MS.values()) // DAY_MS))
    )
    lookback_days = series_stats.withColumn("back", days_back).withColumn(
        "ts", add_millis("end_ts", -DAY_MS * F.col("back"))
    )
    recent_prices = prefilter_by_keys(
        prices, lookback_days, ["outcome_id", utc_day("ts")]
    )
    summaries = [
        summarize_interval(name, F.col("age_ms") < span_ms)
        for name, span_ms in INTERVALS_MS.items()
    ]
    return (
        skew_join(recent_prices, series_stats.drop("whole"), ["outcome_id"], "inner")
        .withColumn("age_ms", millis_between("ts", "end_ts"))
        .groupBy("outcome_id")
        .agg(F.array(*summaries).alias("intervals"))
        .select("outcome_id", F.inline("intervals"))
        .union(series_stats.select("outcome_id", "whole.*"))
        .withColumn("price_change", F.col("last_price") - F.col("first_price"))
    )


def rolling_price_volatility(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compute daily closing prices, price changes and rolling volatility per outcome.

    Days without a price are forward-filled from the previous close and flagged ``is_filled``.
    ``volatility`` is the sample standard deviation of the price changes over the last `days` days.
    """
    window = Window.partitionBy("outcome_id").orderBy("price_day")
    closes = (
        TableReader(spark, data_dir)
        .prices.groupBy("outcome_id", utc_day("ts").alias("price_day"))
        .agg(F.max_by("price", "ts").alias("close_price"))
    )
    days_to_next_close = F.coalesce(
        F.datediff(F.lead("price_day").over(window), "price_day"), F.lit(1)
    )
    daily_prices = (
        closes.withColumn("days_held", days_to_next_close)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_held") - 1)))
        .select(
            "outcome_id",
            F.date_add("price_day", "age").alias("price_day"),
            "close_price",
            (F.col("age") > 0).alias("is_filled"),
        )
        .withColumn(
            "price_change", F.col("close_price") - F.lag("close_price").over(window)
        )
    )
    rolling_stddev = F.stddev_samp("price_change").over(window.rowsBetween(1 - days, 0))
    return daily_prices.withColumn("volatility", F.round(rolling_stddev, 10))


def outcome_price_sums(
    spark: SparkSession, data_dir: str, lowest: float = 0.99, highest: float = 1.01
) -> DataFrame:
    """Find hours in which the sum of a market's outcome prices is outside [`lowest`, `highest`].

    Only hours with a price for every outcome are checked. ``skew_ms`` is the time between the
    earliest and latest of the summed prices, which often explains the discrepancy.
    """
    reader = TableReader(spark, data_dir)
    outcomes = reader.outcomes.select("outcome_id", "market_id")
    anomalies = (
        resample(reader.prices, HOUR_MS)
        .join(outcomes, "outcome_id")
        .groupBy("market_id", F.col("bucket_start").alias("hour_start"))
        .agg(
            F.count("*").alias("outcomes"),
            F.round(F.sum("price"), 6).alias("price_sum"),
            millis_between(F.min("last_ts"), F.max("last_ts")).alias("skew_ms"),
        )
        .filter((F.col("outcomes") > 1) & ~F.col("price_sum").between(lowest, highest))
    )
    outcome_counts = outcomes.groupBy("market_id").agg(F.count("*").alias("outcomes"))
    return anomalies.join(
        outcome_counts, ["market_id", "outcomes"], "left_semi"
    ).select(*anomalies.columns)
