"""Per-trade and per-token trading reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import utc_day
from oddsmill.operators.joins import skew_join
from oddsmill.operators.temporal import as_of_join
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.stored import TableReader


def trade_value() -> Column:
    return F.col("shares") * F.col("price")


def trade_sign() -> Column:
    """Return 1 for a buy, -1 for a sell, and null for any other side."""
    return F.when(F.col("side") == "BUY", 1).when(F.col("side") == "SELL", -1)


def trades_at_quoted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to its as-of quote and compute slippage (positive if worse than quoted)."""
    reader = TableReader(spark, data_dir)
    outcomes = reader.outcomes.selectExpr("token_id AS asset", "outcome_id")
    trades = skew_join(reader.trades, outcomes, ["asset"], "left")
    trades = materialize(
        trades.select("transaction_hash", "outcome_id", "ts", "side", "price")
    )
    quotes = reader.prices.selectExpr(
        "outcome_id", "ts AS quote_ts", "price AS quote_price"
    )
    price_diff = F.col("price") - F.col("quote_price")
    slippage = F.when(F.col("side") == "BUY", price_diff).when(
        F.col("side") == "SELL", 0 - price_diff
    )
    return as_of_join(trades, quotes, "outcome_id", "ts", "quote_ts").select(
        "transaction_hash", "quote_ts", "quote_price", slippage.alias("slippage")
    )


def daily_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each token's trades into daily OHLCV (open, high, low, close, volume) bars."""
    trades = TableReader(spark, data_dir).trades.filter("shares > 0")
    sort_key = F.struct("ts", "transaction_hash")
    return (
        trades.groupBy("asset", utc_day("ts").alias("trade_day"))
        .agg(
            F.min_by("price", sort_key).alias("open_price"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", sort_key).alias("close_price"),
            F.count("*").alias("trades"),
            F.count_distinct("proxy_wallet").alias("wallets"),
            F.sum("shares").alias("shares"),
            F.sum(trade_value()).alias("traded_value"),
        )
        .withColumn("mean_price", F.col("traded_value") / F.col("shares"))
    )
