"""Reports on the open positions maintained by the position load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmill.operators.joins import skew_join
from oddsmill.plans import wallet_rules as rules
from oddsmill.reports.profit import DECIMALS
from oddsmill.reports.trades import trade_sign
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.feeds import POSITION_FEED, TRADE_FEED
from oddsmill.sources.stored import TableReader
from oddsmill.sources.tables import POSITIONS
from oddsmill.sources.trade_index import read_wallet_totals


def _read_validated_positions(reader: TableReader, feed_dir: str) -> DataFrame:
    lines = POSITION_FEED.read(reader.spark, feed_dir)
    return materialize(
        rules.validate_positions(lines, reader.profiles).drop(
            *rules.DESCRIPTIVE_COLUMNS
        )
    )


def get_loaded_positions(reader: TableReader) -> DataFrame:
    """Return positions from a warehouse, or from a simulated load of a feed directory."""
    if reader.is_warehouse:
        return reader.snapshot.read(POSITIONS)
    validated = _read_validated_positions(reader, reader.data_dir)
    return rules.select_open_positions(
        validated, rules.get_latest_position_polls(validated)
    )


def get_loaded_trades(reader: TableReader, *columns: str) -> DataFrame:
    """Return trades from a warehouse, or from a simulated load of a feed directory."""
    trades = reader.trades.select(*columns)
    if reader.is_warehouse:
        return trades
    lines = TRADE_FEED.read(reader.spark, reader.data_dir)
    batch = rules.TradeBatch(
        lines, reader.profiles, read_wallet_totals(reader.snapshot), columns
    )
    return trades.union(
        batch.new_trades(batch.repeated_in(reader.trades)).select(*columns)
    )


def wallet_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open positions and PnL per user. ``top_asset`` has the highest current value."""
    reader = TableReader(spark, data_dir)
    amount_cols = ("initial_value", "current_value", "cash_pnl", "realized_pnl")
    portfolios = (
        get_loaded_positions(reader)
        .groupBy("proxy_wallet")
        .agg(
            F.count("*").alias("positions"),
            F.count_distinct("condition_id").alias("markets"),
            *(F.round(F.sum(name), DECIMALS).alias(name) for name in amount_cols),
            F.min(F.struct(-F.col("current_value"), "asset"))["asset"].alias(
                "top_asset"
            ),
        )
    )
    users = reader.profiles.select("address", "proxy_wallet")
    return skew_join(users, portfolios, ["proxy_wallet"], "inner").drop("proxy_wallet")


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each token's open positions are across wallets.

    ``concentration`` is the Herfindahl index: the sum of the holders' squared shares of the total.
    """
    holdings = (
        get_loaded_positions(TableReader(spark, data_dir))
        .filter("shares > 0")
        .groupBy("asset", "proxy_wallet")
        .agg(F.round(F.sum("shares"), DECIMALS).alias("holding"))
    )
    holding = F.col("holding")
    total = F.sum("holding")
    return holdings.groupBy("asset").agg(
        F.count("*").alias("holders"),
        total.alias("total_shares"),
        F.min(F.struct(-holding, "proxy_wallet"))["proxy_wallet"].alias("top_wallet"),
        F.try_divide(F.max(holding), total).alias("top_share"),
        F.try_divide(F.sum(holding * holding), total * total).alias("concentration"),
    )


def position_changes(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """List positions opened, closed or resized between consecutive successful polls of a wallet.

    Known wallets are read from `tables_dir`, which defaults to the feed directory.
    """
    validated = _read_validated_positions(
        TableReader(spark, tables_dir or data_dir), data_dir
    )
    # Each window partition has at most one row per fetch run.
    run_window = Window.partitionBy("request_key").orderBy("run_id")
    polls = (
        rules.summarize_position_polls(validated)
        .filter("failed_at IS NULL")
        .select(
            *rules.POLL_KEY,
            F.when(F.row_number().over(run_window) > 1, F.col("run_id")).alias(
                "after_in"
            ),
            F.lead("run_id").over(run_window).alias("before_in"),
        )
    )
    # Emit each position twice: as "after" for its own poll and as "before" for the next poll.
    stacked_shares = F.expr("stack(2, after_in, NULL, shares, before_in, shares, NULL)")
    comparison = (
        rules.select_open_positions(validated, polls)
        .select(
            "proxy_wallet", "asset", stacked_shares.alias("run_id", "before", "after")
        )
        .filter("run_id IS NOT NULL")
        .groupBy("proxy_wallet", "run_id", "asset")
        .agg(
            F.round(F.sum("before"), DECIMALS).alias("shares_before"),
            F.round(F.sum("after"), DECIMALS).alias("shares_after"),
        )
    )
    before = F.col("shares_before")
    after = F.col("shares_after")
    change = (
        F.when(before.isNull(), "opened")
        .when(after.isNull(), "closed")
        .otherwise("resized")
    )
    return comparison.filter(~before.eqNullSafe(after)).select(
        "proxy_wallet", "run_id", "asset", change.alias("change"), before, after
    )


def reconcile_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported position against the net shares from the wallet's trades.

    ``result`` is 'match', 'mismatch' or 'no_trades'. A mismatch suggests missing trades.
    """
    reader = TableReader(spark, data_dir)
    join_keys = ["proxy_wallet", "asset"]
    reported = (
        get_loaded_positions(reader)
        .groupBy(*join_keys)
        .agg(F.sum("shares").alias("reported"))
    )
    trade_totals = (
        get_loaded_trades(reader, *join_keys, "side", "shares")
        .filter(F.col("side").isin(*rules.SIDES))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("trades"),
            F.sum(trade_sign() * F.col("shares")).alias("net"),
        )
    )
    comparison = reported.join(trade_totals, join_keys, "left").fillna(
        0, ["trades", "net"]
    )
    difference = F.round(F.col("reported") - F.col("net"), DECIMALS)
    result = F.when(F.col("trades") == 0, "no_trades").when(difference == 0, "match")
    return comparison.select(
        *join_keys,
        F.round("reported", DECIMALS).alias("position_shares"),
        "trades",
        F.round("net", DECIMALS).alias("traded_shares"),
        difference.alias("difference"),
        result.otherwise("mismatch").alias("result"),
    )
