"""Audits of the position and trade loads: per-poll results and missed trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.operators.joins import union_all
from oddsmill.operators.merge import insert_if_absent
from oddsmill.plans import wallet_rules as rules
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.feeds import POSITION_FEED, TRADE_FEED, Feed
from oddsmill.sources.payloads import is_record
from oddsmill.sources.stored import TableReader
from oddsmill.sources.trade_index import read_wallet_totals


def wallet_poll_report(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Report the load result and number of rows stored for every position and trade poll.

    ``result`` is 'unknown_wallet', 'failed' or 'processed'. A processed poll stores no rows if a
    later poll supersedes it, or if all its trades are duplicates.
    """
    tables = TableReader(spark, tables_dir or data_dir)

    def build_poll_facts(
        feed: Feed, polls: DataFrame, loaded_rows: DataFrame
    ) -> DataFrame:
        record_seq = F.when(is_record(), F.col("seq")).alias("record_seq")
        facts = union_all(
            [
                feed.read(spark, data_dir).select(*rules.POLL_KEY, record_seq),
                polls.select(
                    *rules.POLL_KEY, F.col("failed_at").isNull().alias("succeeded")
                ),
                loaded_rows.select(*rules.POLL_KEY, F.lit(True).alias("is_kept")),
            ]
        )
        return facts.withColumn("feed", F.lit(feed.name))

    positions = rules.validate_positions(
        POSITION_FEED.read(spark, data_dir), tables.profiles
    )
    positions = materialize(positions.drop(*rules.DESCRIPTIVE_COLUMNS))
    open_positions = rules.select_open_positions(
        positions, rules.get_latest_position_polls(positions)
    )
    trade_lines = TRADE_FEED.read(spark, data_dir)
    trade_batch = rules.TradeBatch(
        trade_lines,
        tables.profiles,
        read_wallet_totals(tables.snapshot),
        rules.POLL_KEY,
    )
    new_trades = trade_batch.new_trades(trade_batch.repeated_in(tables.trades))

    succeeded = F.bool_and("succeeded")
    result = (
        F.when(succeeded, "processed")
        .when(~succeeded, "failed")
        .otherwise("unknown_wallet")
    )
    return (
        build_poll_facts(
            POSITION_FEED, rules.summarize_position_polls(positions), open_positions
        )
        .union(build_poll_facts(TRADE_FEED, trade_batch.polls, new_trades))
        .groupBy("feed", "run_id", F.col("request_key").alias("wallet"))
        .agg(
            result.alias("result"),
            F.count_distinct("record_seq").alias("records"),
            F.count("is_kept").alias("rows_stored"),
        )
    )


def missed_trades(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the first record of each valid fetched transaction that the trade load skips.

    ``reason`` is 'not_newer' (than the wallet's latest stored trade), 'behind_stop' (on a page
    after the one where pagination stops) or 'failed_poll'.
    """
    tables = TableReader(spark, tables_dir or data_dir)
    lines = TRADE_FEED.read(spark, data_dir)
    detail_columns = ["proxy_wallet", "ts", "shares", "price"]
    batch = rules.TradeBatch(
        lines, tables.profiles, read_wallet_totals(tables.snapshot), detail_columns
    )
    reason = F.when(F.col("is_old"), "not_newer").when(~F.col("is_read"), "behind_stop")
    valid_trades = batch.screened.filter("is_valid").select(
        "transaction_hash",
        "seq",
        "proxy_wallet",
        "ts",
        (F.col("shares") * F.col("price")).alias("trade_value"),
        reason.otherwise("failed_poll").alias("reason"),
        (~F.col("is_taken")).alias("is_missed"),
    )
    # Accepted records sort first, so a transaction is missed only if none of its records is loaded.
    new_trades = insert_if_absent(
        tables.trades, valid_trades, ["transaction_hash"], ["is_missed", "seq"]
    )
    return new_trades.filter("is_missed").drop("is_missed")
