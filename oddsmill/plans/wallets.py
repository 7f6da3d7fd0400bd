"""Position and trade loads. See `oddsmill.plans.markets` for the directory conventions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import DEFAULT_RUN_TIME, timestamp_literal
from oddsmill.ledger.progress import PROGRESS_INTERVAL_SECONDS, screened
from oddsmill.ledger.runs import run_summary
from oddsmill.operators.constraints import first_rejection_reason
from oddsmill.operators.joins import skew_join, disable_broadcast, union_all
from oddsmill.operators.merge import insert_if_absent
from oddsmill.plans import wallet_rules as rules
from oddsmill.plans.comments import COMMENT_STAGE
from oddsmill.plans.runner import (
    Counters,
    Stage,
    quarantine,
    build_quarantine_rows,
    run_stage,
)
from oddsmill.runtime.scratch import materialize, materialize_with_metrics
from oddsmill.runtime.session import run_concurrently
from oddsmill.sources.feeds import POSITION_FEED, TRADE_FEED
from oddsmill.sources.tables import POSITION_POLLS, POSITIONS, PROFILES, TRADES
from oddsmill.sources.trade_index import TradeIndex
from oddsmill.sources.warehouse import Commit, Snapshot, append, replace

INCOMING_TRADE_COLUMNS = [name for name in TRADES.columns if name != "scraped_at"]
# One transaction can fill several orders.
FILL_KEY = ("transaction_hash", "asset", "side")


def _build_poll_rejections(lines: DataFrame, **extra_checks: Column) -> DataFrame:
    """Build quarantine rows for all lines of failed polls and any line matching `extra_checks`.

    Only the line that caused a poll to fail is flagged as an error.
    """
    failure_reason = F.when(
        F.col("failed_at").isNotNull(), F.coalesce("reason", F.lit("failed_poll"))
    )
    reason = (
        F.coalesce(failure_reason, first_rejection_reason(**extra_checks))
        if extra_checks
        else failure_reason
    )
    rejected = lines.withColumn("reason", reason).filter("reason IS NOT NULL")
    return build_quarantine_rows(
        rejected, "request_key", is_error=F.expr("seq <=> failed_at")
    )


def _apply_positions(commit: Commit, lines: DataFrame, run_time: datetime) -> Counters:
    snapshot = commit.base
    validated = materialize(rules.validate_positions(lines, snapshot.read(PROFILES)))
    polls = rules.drop_stale_polls(
        rules.get_latest_position_polls(validated), snapshot.read(POSITION_POLLS)
    )
    polls = materialize(polls)
    wallets = polls.withColumnRenamed("request_key", "proxy_wallet")
    screened(wallets)

    with_poll_status = skew_join(
        validated,
        disable_broadcast(rules.summarize_position_polls(validated)),
        rules.POLL_KEY,
        "inner",
    )
    rejects = _build_poll_rejections(
        with_poll_status, other_wallet=F.expr("proxy_wallet != request_key")
    )
    row_counts = commit.write(
        [
            append(
                POSITIONS,
                rules.build_position_rows(validated, polls, run_time),
                cleared=wallets,
            ),
            replace(POSITION_POLLS, wallets),
            quarantine(snapshot, POSITION_FEED, lines, rejects),
        ]
    )
    return {
        "users_processed": row_counts[POSITION_POLLS.name],
        "positions_scraped": row_counts[POSITIONS.name],
    }


def _apply_trades(commit: Commit, lines: DataFrame, run_time: datetime) -> Counters:
    index = TradeIndex(commit)
    profiles = commit.base.read(PROFILES)
    batch, _ = run_concurrently(
        lines.sparkSession,
        lambda: rules.TradeBatch(lines, profiles, index.totals, INCOMING_TRADE_COLUMNS),
        lambda: index.make_room(0),
    )
    wallets = batch.polls.filter("failed_at IS NULL").select("request_key").distinct()
    screened(wallets)

    def append_new_trades() -> int:
        with index.stored_keys(batch.fresh, batch.fresh_count) as existing_keys:
            return _append_trades(
                commit, index, batch.new_trades(existing_keys), run_time
            )

    rejects = _build_poll_rejections(
        batch.screened, bad_time=F.col("reason") == "bad_time"
    )
    quarantine_changes = [quarantine(commit.base, TRADE_FEED, lines, rejects)]
    trade_count, wallet_count, _ = run_concurrently(
        lines.sparkSession,
        append_new_trades,
        wallets.count,
        lambda: commit.write(quarantine_changes),
    )
    return {"users_processed": wallet_count, "trades_scraped": trade_count}


def _apply_fills(commit: Commit, lines: DataFrame, run_time: datetime) -> Counters:
    index = TradeIndex(commit)
    null_watermarks = rules.get_trade_watermarks(
        commit.base.read(PROFILES), index.totals.limit(0)
    )
    validated = rules.validate_trades(lines, null_watermarks)
    validated, metrics = materialize_with_metrics(
        validated, valid=F.count_if("is_valid")
    )
    rejects = build_quarantine_rows(
        validated.filter("reason IS NOT NULL"), "request_key", is_error=True
    )
    commit.write([quarantine(commit.base, TRADE_FEED, lines, rejects)])
    valid_fills = validated.filter("is_valid").select(*INCOMING_TRADE_COLUMNS)
    with index.stored_keys(valid_fills, metrics["valid"]) as existing_keys:
        new_fills = insert_if_absent(existing_keys, valid_fills, FILL_KEY, ["seq"])
        return {"trades_scraped": _append_trades(commit, index, new_fills, run_time)}


def _append_trades(
    commit: Commit, index: TradeIndex, new_trades: DataFrame, run_time: datetime
) -> int:
    """Append new trades, update the key index and wallet totals, and return the number added."""
    timestamped = new_trades.withColumns(
        {"scraped_at": timestamp_literal(run_time), "displaces": F.lit(False)}
    )
    trades, metrics = materialize_with_metrics(timestamped, trades=F.count("*"))
    changes = [append(TRADES, trades), index.totals_change(index.totals_with(trades))]
    run_concurrently(
        new_trades.sparkSession,
        lambda: commit.write(changes),
        lambda: index.add_keys(trades, metrics["trades"]),
    )
    return metrics["trades"]


def _read_known_wallets(tables: Snapshot) -> DataFrame:
    return rules.get_known_wallets(tables.read(PROFILES))


_WALLET_STAGE_OPTIONS = {
    "progress": "users_processed",
    "needs": [PROFILES],
    "items": _read_known_wallets,
}
POSITION_STAGE = Stage(
    "user-positions", POSITION_FEED, _apply_positions, **_WALLET_STAGE_OPTIONS
)
TRADE_STAGE = Stage("user-trades", TRADE_FEED, _apply_trades, **_WALLET_STAGE_OPTIONS)
FILL_STAGE = Stage(
    "user-trades",
    TRADE_FEED,
    _apply_fills,
    "trades_scraped",
    [PROFILES],
    variant="backfill",
)


def load_positions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    note_seconds: float = PROGRESS_INTERVAL_SECONDS,
) -> DataFrame:
    """Replace each polled wallet's open positions with its latest holdings in a single run.

    An empty poll deletes the wallet's positions. A failed poll is quarantined and changes nothing,
    and wallets that were not polled keep their rows. Returns the main columns of all positions.
    """
    result = run_stage(
        spark, POSITION_STAGE, input_dir, output_dir, run_time, note_seconds
    )
    return result.after.read(POSITIONS).select(
        "seq",
        "proxy_wallet",
        "asset",
        "condition_id",
        "shares",
        "avg_price",
        "initial_value",
        "current_value",
        "cash_pnl",
        "realized_pnl",
        "icon",
        "end_date",
        "scraped_at",
    )


def load_trades(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    note_seconds: float = PROGRESS_INTERVAL_SECONDS,
) -> DataFrame:
    """Append trades newer than each known wallet's latest stored trade in a single run.

    Trades are deduplicated by transaction hash, keeping the first record. Trades these rules skip
    are listed by `missed_trades` and recovered by `backfill_trade_fills`. Returns the main columns
    of all trades, with ``is_new`` flagging those added by this load.
    """
    result = run_stage(
        spark, TRADE_STAGE, input_dir, output_dir, run_time, note_seconds
    )
    return result.appended(TRADES).select(
        "transaction_hash",
        "proxy_wallet",
        "side",
        "asset",
        "shares",
        "price",
        "ts",
        "icon",
        "is_new",
    )


def backfill_trade_fills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Backfill trades from the full feed, ignoring watermarks, pagination and poll failures.

    Stores one row per fill, keyed by transaction hash, asset and side. Existing rows never change.
    """
    result = run_stage(spark, FILL_STAGE, input_dir, output_dir, run_time)
    fills = result.appended(TRADES)
    return fills.select(*FILL_KEY, "proxy_wallet", "shares", "price", "ts", "is_new")


def sync_user_wallets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the comment, position and trade feeds in `input_dir`, in that order.

    Comments load first so that new authors' wallets are known to the other two loads. Each
    available feed is loaded in its own run, and the job is safe to rerun after an interruption.
    Returns the run summaries.
    """
    stages = (COMMENT_STAGE, POSITION_STAGE, TRADE_STAGE)
    stages_to_run = [stage for stage in stages if stage.feed.is_in(spark, input_dir)]
    if not stages_to_run:
        raise FileNotFoundError(f"{input_dir} holds no comments, positions or trades")
    results = [
        run_stage(spark, stage, input_dir, output_dir, run_time)
        for stage in stages_to_run
    ]
    return union_all(
        run_summary(spark, output_dir, result.run_id) for result in results
    ).drop("errors")
