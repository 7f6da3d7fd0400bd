"""Reports on how accurately prices and traders predicted the outcomes of resolved markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.text import finite_number, json_list
from oddsmill.functions.times import HOUR_MS, add_millis
from oddsmill.operators.joins import prefilter_by_keys, skew_join
from oddsmill.operators.merge import first_per_key
from oddsmill.operators.temporal import as_of_join
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.stored import TableReader


def get_resolved_tokens(markets: DataFrame) -> DataFrame:
    """Return each ``token_id`` of a resolved market with its ``position`` and ``won`` flag.

    A market is resolved when it is closed, has a non-null close time, and has one outcome priced
    at 1 and all others at 0.
    """
    closed_markets = markets.filter("closed AND closed_time IS NOT NULL").select(
        "market_id",
        "category",
        "closed_time",
        "clob_token_ids",
        F.transform(json_list(F.col("outcome_prices")), finite_number).alias("payouts"),
    )
    is_resolved = F.expr("size(payouts) > 1 AND array_remove(payouts, 0D) = array(1D)")
    payout = F.posexplode(F.when(is_resolved, F.col("payouts"))).alias(
        "position", "payout"
    )
    tokens = closed_markets.select("*", payout).selectExpr(
        "market_id",
        "category",
        "closed_time",
        "position",
        "payout = 1 AS won",
        "get(clob_token_ids, position) AS token_id",
    )
    return tokens.filter("token_id IS NOT NULL")


def get_resolved_cases(reader: TableReader) -> DataFrame:
    """Join `get_resolved_tokens` to stored outcomes, replacing ``token_id`` with ``outcome_id``."""
    tokens = get_resolved_tokens(reader.markets)
    outcomes = reader.outcomes.select("token_id", "outcome_id")
    return skew_join(tokens, outcomes, ["token_id"], "inner").drop("token_id")


def price_calibration(
    spark: SparkSession, data_dir: str, hours_ahead: int = 24, bins: int = 10
) -> DataFrame:
    """Compare prices `hours_ahead` hours before market close with observed wins, per price bin.

    In a well-calibrated market, the win rate of a price bin is close to its mean forecast.
    ``brier`` is the Brier score, the mean squared error of the forecasts.
    """
    reader = TableReader(spark, data_dir)
    forecast_time = add_millis("closed_time", -hours_ahead * HOUR_MS).alias("asked_at")
    cases = materialize(
        get_resolved_cases(reader).select("outcome_id", "won", forecast_time)
    )
    forecasts = as_of_join(cases, reader.prices, "outcome_id", "asked_at", "ts")
    price = F.col("price")
    price_bin = F.least(F.greatest(F.floor(price * bins), F.lit(0)), F.lit(bins - 1))
    return (
        forecasts.filter(price.isNotNull())
        .groupBy(price_bin.cast("int").alias("price_bin"))
        .agg(
            F.count("*").alias("cases"),
            F.count_if("won").alias("wins"),
            F.avg(price).alias("mean_forecast"),
            F.avg(F.pow(price - F.col("won").cast("double"), 2)).alias("brier"),
        )
    )


def wallet_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each wallet wins more often than its purchase prices imply.

    A bet aggregates a wallet's buys of one token in a resolved market, made before the market
    closed. Its implied probability is the volume-weighted average price paid. ``skill`` is the
    z-score of actual wins against expected wins.
    """
    reader = TableReader(spark, data_dir)
    tokens = first_per_key(
        get_resolved_tokens(reader.markets), ["token_id"], ["market_id", "position"]
    )
    tokens = materialize(tokens.selectExpr("token_id AS asset", "closed_time", "won"))
    buys = reader.trades.filter(
        "side = 'BUY' AND shares > 0 AND price > 0 AND price < 1"
    )
    bets = (
        skew_join(
            prefilter_by_keys(buys, tokens, ["asset"]), tokens, ["asset"], "inner"
        )
        .filter("ts < closed_time")
        .groupBy("proxy_wallet", "asset", "won")
        .agg(F.expr("sum(shares * price) / sum(shares) AS chance"))
    )
    wins = F.count_if("won")
    expected_wins = F.sum("chance")
    wins_stddev = F.sqrt(F.sum(F.expr("chance * (1 - chance)")))
    return bets.groupBy("proxy_wallet").agg(
        F.count("*").alias("bets"),
        wins.alias("wins"),
        expected_wins.alias("expected_wins"),
        F.round(F.try_divide(wins - expected_wins, wins_stddev), 6).alias("skill"),
    )
