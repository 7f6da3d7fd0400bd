"""Look up trades and positions by wallet, market and time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddsmill.lookups.filters import (
    WEEK_END,
    WEEK_START,
    get_most_frequent_value,
    join_details,
    filter_by_values,
    union_named_reads,
    open_tables,
)
from oddsmill.lookups.reads import FilterQuery, BatchQuery, build_read_query
from oddsmill.operators.merge import first_per_key
from oddsmill.plans.runner import ensure_warehouse
from oddsmill.plans.wallets import POSITION_STAGE
from oddsmill.sources.stored import ensure_table_layout
from oddsmill.sources.tables import POSITIONS, PRIOR_POSITIONS, PROFILES, TRADES
from oddsmill.sources.warehouse import Snapshot


def read_trades(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    wallet: str | None = None,
    market: str | None = None,
    transaction_hash: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Read trades by any of hash, wallet, market and time, or run the 'trades' `requests`.

    `market` is a condition ID. The time range excludes `end`.
    """
    filters = {
        "transaction_hash": transaction_hash,
        "proxy_wallet": wallet,
        "condition_id": market,
    }
    tables = open_tables(spark, data_dir, TRADES)
    return _query_trades(
        tables,
        build_read_query(
            spark, data_dir, "trades", requests, FilterQuery(filters, start, end)
        ),
    )


def trades_in_time_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = WEEK_START,
    end: datetime = WEEK_END,
    wallet: str | None = None,
    market: str | None = None,
) -> DataFrame:
    """Optimize the trades layout for range scans, then read one range with trader profiles."""
    tables = open_tables(
        spark, ensure_table_layout(spark, data_dir, output_dir, TRADES), PROFILES
    )
    trades = _query_trades(
        tables,
        FilterQuery({"proxy_wallet": wallet, "condition_id": market}, start, end),
    )
    return _with_wallet_owner(trades.drop("asset", "outcome", "title"), tables)


def read_positions(
    spark: SparkSession,
    data_dir: str,
    wallet: str | None = None,
    market: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    requests: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read positions by any of wallet, market and scrape time, or run the 'positions' `requests`.

    A warehouse is read directly. For any other directory, the position feed is first loaded on top
    of its ``prior_positions``. ``is_new`` flags rows loaded from the feed. Their ``row_id`` is the
    feed line's ``seq``; other rows use their ``position_id``.
    """
    filter_query = FilterQuery(
        {"proxy_wallet": wallet, "condition_id": market}, start, end
    )
    query = build_read_query(spark, data_dir, "positions", requests, filter_query)
    prior_tables = [(POSITIONS, PRIOR_POSITIONS)]
    tables = open_tables(
        spark,
        ensure_warehouse(spark, data_dir, output_dir, POSITION_STAGE, prior_tables),
    )
    positions = tables.read(POSITIONS).selectExpr(
        "seq IS NOT NULL AS is_new",
        "coalesce(seq, position_id) AS row_id",
        *filter_query.wanted,
        *("asset", "shares", "avg_price", "current_value", "cash_pnl", "scraped_at"),
    )
    return query.answer(positions, "scraped_at")


def find_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read positions for the top wallet and the top market by position count.

    If the directory contains a position feed, it is loaded first.
    """
    tables = open_tables(
        spark, ensure_warehouse(spark, data_dir, output_dir, POSITION_STAGE), PROFILES
    )
    output_cols = (
        "seq",
        "proxy_wallet",
        "condition_id",
        "asset",
        "title",
        "outcome",
        "shares",
    )
    positions = tables.read(POSITIONS).select(*output_cols, "current_value")

    def filter_by_most_frequent(column: str) -> DataFrame:
        return filter_by_values(
            positions, **{column: get_most_frequent_value(positions, column)}
        )

    results = union_named_reads(
        wallet=filter_by_most_frequent("proxy_wallet"),
        market=filter_by_most_frequent("condition_id"),
    )
    return _with_wallet_owner(results, tables)


def _query_trades(tables: Snapshot, query: FilterQuery | BatchQuery) -> DataFrame:
    key_cols = "transaction_hash", "proxy_wallet", "condition_id"
    detail_cols = "asset", "side", "shares", "price", "ts", "outcome", "title"
    return query.answer(
        query.scan(tables, TRADES).select(*key_cols, *detail_cols), "ts"
    )


def _with_wallet_owner(df: DataFrame, tables: Snapshot) -> DataFrame:
    """Join each wallet's owner profile, choosing the lowest address if several share a wallet."""
    profiles = tables.read(PROFILES).select("proxy_wallet", "address", "user_name")
    return join_details(df, first_per_key(profiles, ["proxy_wallet"], ["address"]))
