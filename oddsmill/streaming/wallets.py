"""Positions and trades, updated incrementally from the wallet feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import DEFAULT_RUN_TIME, timestamp_literal
from oddsmill.operators.joins import matching, union_all
from oddsmill.operators.merge import upsert_earliest
from oddsmill.plans import wallet_rules as rules
from oddsmill.plans.runner import quarantine, build_quarantine_rows
from oddsmill.plans.wallets import INCOMING_TRADE_COLUMNS, POSITION_STAGE, TRADE_STAGE
from oddsmill.runtime.scratch import materialize, materialize_with_metrics
from oddsmill.sources.feeds import TRADE_FEED, deduplicate_lines
from oddsmill.sources.tables import POSITION_POLLS, POSITIONS, PROFILES, TRADES, Table
from oddsmill.sources.trade_index import TradeIndex
from oddsmill.sources.warehouse import TableChange, append, replace
from oddsmill.streaming.rescreening import RowHistory, SharedTable
from oddsmill.streaming.runner import FILES_PER_BATCH, Stream, BatchContext

WATERMARKS = Table(
    "streamed_watermarks",
    {"proxy_wallet": "STRING", "last_ts": "TIMESTAMP"},
    ("proxy_wallet",),
)
# Each run records a wallet once if it adds any trades for that wallet.
_RUN_TRADERS = Table("streamed_traders", {"proxy_wallet": "STRING"}, ("proxy_wallet",))


def _merge_positions(
    lines: DataFrame, tables: BatchContext, run_time: datetime
) -> list[TableChange]:
    """Revalidate the batch's polls with their earlier lines, since any line can invalidate a poll.

    Older polls are read only for wallets whose current poll has been invalidated.
    """
    validated = rules.validate_positions(lines, tables.now.read(PROFILES))
    history = RowHistory("streamed_positions", tables.now, validated, order="run_id")
    shared_polls = SharedTable(POSITION_POLLS, tables)
    shared_positions = SharedTable(POSITIONS, tables, marker=shared_polls)
    failed_polls = history.arrived.filter("reason IS NOT NULL").selectExpr(
        "request_key AS proxy_wallet", "run_id"
    )
    invalidated_wallets, metrics = materialize_with_metrics(
        matching(shared_polls.own, failed_polls, failed_polls.columns).select(
            "proxy_wallet"
        ),
        wallets=F.count("*"),
    )
    prior_lines = matching(history.recent, history.arrived, rules.POLL_KEY)
    applied_polls = tables.now.read(POSITION_POLLS)
    if metrics["wallets"]:
        fallback_lines = matching(
            history.earlier, invalidated_wallets.toDF("request_key"), ["request_key"]
        )
        prior_lines = deduplicate_lines(prior_lines.unionByName(fallback_lines))
        base_polls = matching(shared_polls.base, invalidated_wallets, POSITIONS.key)
        applied_polls = applied_polls.join(
            invalidated_wallets, "proxy_wallet", "left_anti"
        ).unionByName(base_polls)
    poll_lines = history.new.unionByName(prior_lines)
    polls = materialize(
        rules.drop_stale_polls(
            rules.get_latest_position_polls(poll_lines), applied_polls
        )
    )

    current_polls = polls.withColumnRenamed("request_key", "proxy_wallet")
    # If all of a wallet's streamed polls have failed, roll back to the rows written by other loads.
    rollback_wallets = invalidated_wallets.join(
        current_polls, "proxy_wallet", "left_anti"
    )

    def build_changes(
        table: Table, shared: SharedTable, rows: DataFrame
    ) -> list[TableChange]:
        if metrics["wallets"]:
            rows = union_all([rows, matching(shared.base, rollback_wallets, table.key)])
        return [
            append(
                table, rows, cleared=union_all([current_polls, invalidated_wallets])
            ),
            *shared.save(current_polls),
        ]

    run_polls = tables.now.written_after(tables.run_began, POSITION_POLLS)
    poll_change, *state_changes = build_changes(
        POSITION_POLLS, shared_polls, _flag_first_seen_wallets(current_polls, run_polls)
    )
    return [
        *build_changes(
            POSITIONS,
            shared_positions,
            rules.build_position_rows(poll_lines, polls, run_time),
        ),
        poll_change.counting("is_first"),
        *state_changes,
        history.change(),
    ]


def _flag_first_seen_wallets(
    wallets: DataFrame, counted_wallets: DataFrame
) -> DataFrame:
    """Add an ``is_first`` flag that is true for wallets not yet counted in this run."""
    seen = counted_wallets.selectExpr("proxy_wallet", "false AS is_first")
    return wallets.join(seen, "proxy_wallet", "left").fillna({"is_first": True})


POSITION_STREAM = Stream(
    "positions",
    POSITION_STAGE,
    _merge_positions,
    {"users_processed": POSITION_POLLS, "positions_scraped": POSITIONS},
)


def stream_positions(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    seed_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = FILES_PER_BATCH,
    log_dir: str | None = None,
) -> DataFrame:
    """Update each wallet's open positions from its latest successful poll and return all positions.

    A poll can span several batches. If a later line invalidates it, the previous poll is restored.
    """
    context = POSITION_STREAM.run(
        spark, landing_dir, output_dir, seed_dir, run_time, files_per_batch, log_dir
    )
    positions = context.now.read(POSITIONS)
    return positions.select(
        "seq", "proxy_wallet", "asset", "shares", "current_value", "cash_pnl"
    )


def _merge_trades(
    lines: DataFrame, tables: BatchContext, run_time: datetime
) -> list[TableChange]:
    """Deduplicate the batch against the trade index to avoid scanning the trades table."""
    index, changes = TradeIndex(tables.commit), []
    watermarks = tables.now.read(WATERMARKS)
    if tables.now.version == tables.start.version:
        watermarks = rules.get_trade_watermarks(
            tables.start.read(PROFILES), index.totals
        ).dropna()
        changes.append(append(WATERMARKS, watermarks))
    wallets = rules.get_known_wallets(tables.now.read(PROFILES))
    validated = rules.validate_trades(
        lines, wallets.join(watermarks, "proxy_wallet", "left")
    )
    validated, input_metrics = materialize_with_metrics(validated, records=F.count("*"))
    incoming = validated.filter("is_valid AND NOT is_old").select(
        *INCOMING_TRADE_COLUMNS
    )
    with index.stored_keys(incoming, input_metrics["records"]) as keys:
        stored_keys = materialize(keys)
    upserts, upsert_metrics = materialize_with_metrics(
        upsert_earliest(stored_keys, incoming, TRADES.key, ["seq"]).withColumn(
            "scraped_at", timestamp_literal(run_time)
        ),
        trades=F.count("*"),
        displacing=F.count_if("displaces"),
    )
    index.add_keys(upserts, upsert_metrics["trades"])
    superseded = (
        matching(stored_keys, upserts, TRADES.key)
        if upsert_metrics["displacing"]
        else None
    )

    traders = upserts.select("proxy_wallet").distinct()
    run_traders = tables.now.written_after(tables.run_began, _RUN_TRADERS)
    rejects = build_quarantine_rows(
        validated.filter("reason IS NOT NULL"), "request_key", is_error=True
    )
    return [
        *changes,
        replace(TRADES, upserts, only_where="displaces").counting("NOT displaces"),
        index.totals_change(index.totals_with(upserts, superseded)),
        replace(_RUN_TRADERS, traders.join(run_traders, "proxy_wallet", "left_anti")),
        quarantine(tables.now, TRADE_FEED, lines, rejects),
    ]


TRADE_STREAM = Stream(
    "trades",
    TRADE_STAGE,
    _merge_trades,
    {"users_processed": _RUN_TRADERS, "trades_scraped": TRADES},
)


def stream_trades(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    seed_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = FILES_PER_BATCH,
    log_dir: str | None = None,
) -> DataFrame:
    """Ingest new trades, deduplicated by transaction, and return all trades added by the stream.

    Records are validated individually. Each wallet's watermark is fixed at its latest trade when
    the stream first started: pages arrive newest first, so advancing it would drop older pages.
    """
    context = TRADE_STREAM.run(
        spark, landing_dir, output_dir, seed_dir, run_time, files_per_batch, log_dir
    )
    return context.now.written_after(context.start.version, TRADES).select(
        "transaction_hash", "proxy_wallet", "side", "asset", "shares", "price", "ts"
    )
