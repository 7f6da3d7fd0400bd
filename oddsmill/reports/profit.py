"""Wallet profit and loss (PnL) reports computed from trade history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from oddsmill.operators.joins import skew_join
from oddsmill.operators.ordered import (
    CHUNK_COLUMN,
    MAX_UNSPLIT_GROUP_ROWS,
    split_into_chunks,
)
from oddsmill.plans.wallet_rules import SIDES
from oddsmill.reports.trades import trade_sign, trade_value
from oddsmill.sources.stored import TableReader

# Decimal places for reported share quantities and monetary amounts.
DECIMALS = 6

_POSITION_KEY = ["proxy_wallet", "asset"]
# 'BUY' sorts before 'SELL', so a sell can use shares bought at the same timestamp.
_TRADE_ORDER = ["ts", "side", "transaction_hash"]


def wallet_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's profit, marking open positions to market at the latest quote.

    Tokens without a price series fall back to their latest trade price.
    """
    reader = TableReader(spark, data_dir)
    trades = reader.trades.filter(F.col("side").isin(*SIDES))
    latest_prices = reader.prices.groupBy("outcome_id").agg(
        F.max_by("price", "ts").alias("quoted")
    )
    quotes = reader.outcomes.join(latest_prices, "outcome_id").selectExpr(
        "token_id AS asset", "quoted"
    )
    mark_prices = (
        trades.groupBy("asset")
        .agg(F.max_by("price", F.struct("ts", "transaction_hash")).alias("traded"))
        .join(quotes, "asset", "left")
        .selectExpr("asset", "coalesce(quoted, traded) AS mark")
    )

    def sum_trade_value(side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, trade_value()).otherwise(0.0))

    positions = trades.groupBy(*_POSITION_KEY).agg(
        sum_trade_value("BUY").alias("bought_for"),
        sum_trade_value("SELL").alias("sold_for"),
        F.sum(trade_sign() * F.col("shares")).alias("net_shares"),
    )
    spent = F.sum("bought_for")
    received = F.sum("sold_for")
    holding_value = F.sum(F.col("net_shares") * F.col("mark"))
    return (
        skew_join(positions, mark_prices, ["asset"], "inner")
        .groupBy("proxy_wallet")
        .agg(
            F.count("*").alias("assets"),
            F.round(spent, DECIMALS).alias("spent"),
            F.round(received, DECIMALS).alias("received"),
            F.round(holding_value, DECIMALS).alias("holding_value"),
            F.round(received - spent + holding_value, DECIMALS).alias("profit"),
        )
    )


def wallet_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each position's size, average price and realised profit from the trade history."""
    return compute_cost_basis(TableReader(spark, data_dir).trades)


def compute_cost_basis(
    trades: DataFrame, max_unsplit_rows: int = MAX_UNSPLIT_GROUP_ROWS
) -> DataFrame:
    """Compute each position's cost basis from its ordered trades using the average cost method.

    A buy updates the average price. A sell realises the difference between its price and the
    average, capped at the shares held; any excess is reported as ``uncovered_shares``.

    The calculation is sequential, but it decomposes into mergeable per-chunk results, so a long
    trade history can be distributed across tasks:

    * Shares held equal the running net shares minus their running minimum, if that is negative.
    * Given the shares held, a buy updates the average to ``kept * average + added``. These affine
      updates compose.
    * The cost of the shares sold is the total buy cost minus the cost of the shares still held.
    """
    valid_trades = trades.filter(F.col("side").isin(*SIDES) & (F.col("shares") > 0))
    valid_trades = valid_trades.select(*_POSITION_KEY, *_TRADE_ORDER, "shares", "price")
    chunked = split_into_chunks(
        valid_trades, _POSITION_KEY, _TRADE_ORDER, max_unsplit_rows
    )
    chunked_trades = chunked.rows.withColumn("opening", F.lit(0.0))
    if chunked.of_cut_groups is not None:
        opening_holdings = _compute_opening_holdings(chunked.of_cut_groups)
        chunked_trades = chunked.rows.join(
            opening_holdings, [*_POSITION_KEY, CHUNK_COLUMN], "left"
        ).fillna({"opening": 0.0})

    updates = F.sort_array(F.collect_list(F.struct(CHUNK_COLUMN, "kept", "added")))
    avg_price = F.aggregate(
        updates, F.lit(0.0), lambda acc, update: update["kept"] * acc + update["added"]
    )
    totals = (
        _compute_chunk_effects(chunked_trades)
        .groupBy(*_POSITION_KEY)
        .agg(
            F.max_by("held", CHUNK_COLUMN).alias("held"),
            avg_price.alias("average"),
            *(F.sum(name).alias(name) for name in ("cost", "proceeds", "uncovered")),
        )
    )
    return totals.selectExpr(
        *_POSITION_KEY,
        f"round(held, {DECIMALS}) AS held_shares",
        "IF(cost IS NULL, NULL, average) AS avg_price",
        f"round(coalesce(proceeds - (cost - held * average), 0), {DECIMALS}) AS realized_pnl",
        f"round(coalesce(uncovered, 0), {DECIMALS}) AS uncovered_shares",
    )


def _chunk_window() -> WindowSpec:
    return Window.partitionBy(*_POSITION_KEY, CHUNK_COLUMN).orderBy(*_TRADE_ORDER)


def _with_running_net(trades: DataFrame) -> DataFrame:
    running_window = _chunk_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return trades.withColumns(
        {
            "net": F.sum(trade_sign() * F.col("shares")).over(running_window),
            "turn": F.row_number().over(running_window),
        }
    ).withColumn("lowest_net", F.min("net").over(running_window))


def _compute_opening_holdings(trades: DataFrame) -> DataFrame:
    """Compute the shares held at the start of each chunk of a split position."""
    chunks = (
        _with_running_net(trades)
        .groupBy(*_POSITION_KEY, CHUNK_COLUMN)
        .agg(F.max_by("net", "turn").alias("net"), F.min("net").alias("lowest_net"))
    )
    position_window = Window.partitionBy(*_POSITION_KEY).orderBy(CHUNK_COLUMN)
    preceding_window = position_window.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn(
        "net_before", F.coalesce(F.sum("net").over(preceding_window), F.lit(0.0))
    )
    min_net = F.least(
        F.min(F.col("net_before") + F.col("lowest_net")).over(preceding_window),
        F.lit(0.0),
    )
    return chunks.select(
        *_POSITION_KEY, CHUNK_COLUMN, (F.col("net_before") - min_net).alias("opening")
    )


def _compute_chunk_effects(trades: DataFrame) -> DataFrame:
    """Aggregate each chunk's trades into one position update, given its ``opening`` holding."""
    is_buy = F.col("side") == "BUY"
    shares = F.col("shares")
    held_before = F.col("held_before")
    sold_shares = F.when(~is_buy, F.least(shares, held_before))
    following_window = (
        _chunk_window()
        .orderBy(F.desc("turn"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_running_net(trades)
        .withColumn("held", F.col("net") + F.greatest("opening", -F.col("lowest_net")))
        .withColumn(
            "held_before", F.coalesce(F.lag("held").over(_chunk_window()), "opening")
        )
        .withColumn(
            "kept", F.when(is_buy, held_before / (held_before + shares)).otherwise(1.0)
        )
        .withColumn(
            "added",
            F.when(is_buy, trade_value() / (held_before + shares)).otherwise(0.0),
        )
        .withColumn(
            "kept_later",
            F.coalesce(F.product("kept").over(following_window), F.lit(1.0)),
        )
        .groupBy(*_POSITION_KEY, CHUNK_COLUMN)
        .agg(
            F.max_by("held", "turn").alias("held"),
            F.product("kept").alias("kept"),
            F.sum(F.col("added") * F.col("kept_later")).alias("added"),
            F.sum(F.when(is_buy, trade_value())).alias("cost"),
            F.sum(sold_shares * F.col("price")).alias("proceeds"),
            F.sum(shares - sold_shares).alias("uncovered"),
        )
    )
