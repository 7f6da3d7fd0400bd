"""Reports on price correlation between markets and on comment activity around price jumps.

Each market is represented by the price series of its first outcome. The series is first resampled
to hourly or daily closes, which bounds the number of rows per day regardless of input frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmill.functions.times import (
    DAY_MS,
    HOUR_MS,
    bucket_start,
    millis_between,
    add_millis,
)
from oddsmill.operators.joins import prefilter_by_keys, skew_join
from oddsmill.reports.prices import resample
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.stored import TableReader

# Approximate block size for the salted self-join that spreads an event's market pairs across tasks.
_MARKETS_PER_BLOCK = 64


def _get_closing_prices(reader: TableReader, bucket_ms: int) -> DataFrame:
    """Return the close per market and bucket, with ``price_change`` from the ``previous`` close."""
    first_tokens = reader.markets.selectExpr(
        "market_id", "get(clob_token_ids, 0) AS token_id"
    )
    outcomes = reader.outcomes.select("token_id", "outcome_id")
    first_outcomes = materialize(
        first_tokens.join(outcomes, "token_id").drop("token_id")
    )
    window = Window.partitionBy("outcome_id").orderBy("bucket_start")
    closes = (
        resample(
            prefilter_by_keys(reader.prices, first_outcomes, ["outcome_id"]), bucket_ms
        )
        .withColumn(
            "previous", F.lag(F.struct("bucket_start", "last_ts", "price")).over(window)
        )
        .withColumn(
            "price_change", F.round(F.col("price") - F.col("previous.price"), 6)
        )
    )
    return closes.join(first_outcomes, "outcome_id")


def _get_event_links(reader: TableReader) -> DataFrame:
    return reader.event_links.dropna().distinct()


def comments_around_price_jumps(
    spark: SparkSession, data_dir: str, min_change: float = 0.1, hours: int = 24
) -> DataFrame:
    """Find price jumps between hourly closes and count the market's comments before and after.

    The two closes must be at most `hours` apart, and only comments within `hours` of the jump are
    counted. Comments are linked to a market through its events. A comment with the same timestamp
    as the jump counts as after it.
    """
    reader = TableReader(spark, data_dir)
    span_ms = hours * HOUR_MS
    jumps = materialize(
        _get_closing_prices(reader, HOUR_MS)
        .filter(F.abs("price_change") >= min_change)
        .filter(millis_between("previous.last_ts", "last_ts") <= span_ms)
        .selectExpr("market_id", "last_ts AS jump_at", "price", "price_change")
    )
    # A jump's comments fall in three time buckets, so joining on the bucket limits fan-out.
    buckets = F.array(
        *(
            bucket_start(add_millis("jump_at", offset * span_ms), span_ms)
            for offset in (-1, 0, 1)
        )
    )
    event_jumps = skew_join(jumps, _get_event_links(reader), ["market_id"], "inner")
    comments = reader.comments.dropna(subset="created_at")
    is_after = F.col("created_at") >= F.col("jump_at")
    comment_counts = (
        skew_join(
            comments.withColumn("bucket", bucket_start("created_at", span_ms)),
            event_jumps.withColumn("bucket", F.explode(buckets)),
            ["event_id", "bucket"],
            "inner",
        )
        .filter(F.abs(millis_between("jump_at", "created_at")) <= span_ms)
        .groupBy("market_id", "jump_at")
        .agg(
            F.count_if(~is_after).alias("comments_before"),
            F.count_if(is_after).alias("comments_after"),
            F.count_distinct(F.when(is_after, F.col("user_address"))).alias(
                "commenters_after"
            ),
        )
    )
    return jumps.join(comment_counts, ["market_id", "jump_at"], "left").fillna(0)


def correlated_markets(
    spark: SparkSession, data_dir: str, min_days: int = 10
) -> DataFrame:
    """Compute the correlation of daily price changes between markets in the same event.

    A pair requires at least `min_days` days with a day-over-day change available for both markets.
    The Pearson ``correlation`` is null if either market's change is constant across those days.
    """
    reader = TableReader(spark, data_dir)
    moves = materialize(
        _get_closing_prices(reader, DAY_MS)
        .filter(millis_between("previous.bucket_start", "bucket_start") == DAY_MS)
        .selectExpr("market_id", "bucket_start AS day", "price_change AS move")
    )
    eligible_markets = (
        moves.groupBy("market_id").count().filter(F.col("count") >= min_days)
    )
    links = _get_event_links(reader).join(eligible_markets, "market_id", "left_semi")
    pairs = _pair_markets_by_event(materialize(links))
    moves_a = skew_join(
        pairs, moves.toDF("market_a", "day", "a"), ["market_a"], "inner"
    )
    paired_moves = skew_join(
        moves_a, moves.toDF("market_b", "day", "b"), ["market_b", "day"], "inner"
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        paired_moves.groupBy("market_a", "market_b")
        .agg(
            F.count("*").alias("days"),
            F.when(both_have_variance, F.round(pearson, 6)).alias("correlation"),
        )
        .filter(F.col("days") >= min_days)
    )


def _pair_markets_by_event(links: DataFrame) -> DataFrame:
    """Return the distinct unordered pairs of markets that share an event."""
    block_counts = links.groupBy("event_id").agg(
        F.expr(f"count(*) DIV {_MARKETS_PER_BLOCK} + 1 AS blocks")
    )
    with_block_counts = skew_join(links, block_counts, ["event_id"], "inner")
    salted = with_block_counts.selectExpr(
        "event_id", "pmod(xxhash64(market_id), blocks) block", "market_id market_a"
    )
    replicated = with_block_counts.selectExpr(
        "event_id", "explode(sequence(0L, blocks - 1)) block", "market_id market_b"
    )
    pairs = salted.join(replicated, ["event_id", "block"]).filter("market_a < market_b")
    return pairs.select("market_a", "market_b").distinct()
