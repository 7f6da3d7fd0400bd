"""The full load: markets, then comments, then prices, recorded as a single run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.ledger.progress import PROGRESS_INTERVAL_SECONDS
from oddsmill.ledger.recorder import get_latest_run
from oddsmill.ledger.runs import run_summary
from oddsmill.operators.joins import union_all
from oddsmill.plans.comments import COMMENT_STAGE
from oddsmill.plans.markets import MARKET_STAGE
from oddsmill.plans.prices import PRICE_STAGE
from oddsmill.plans.runner import Stage, run_load
from oddsmill.plans.snapshots import SNAPSHOT_STAGE
from oddsmill.sources import tables
from oddsmill.sources.warehouse import Snapshot

STAGES = (MARKET_STAGE, COMMENT_STAGE, PRICE_STAGE)
LOADED_TABLES = (
    tables.MARKETS,
    tables.EVENTS,
    tables.TAGS,
    tables.OUTCOMES,
    tables.EVENT_LINKS,
    tables.TAG_LINKS,
    tables.COMMENTS,
    tables.PROFILES,
    tables.REACTIONS,
    tables.CHECKPOINTS,
    tables.PRICES,
)


def _get_stages(snapshots: bool) -> tuple[Stage, ...]:
    return (*STAGES, SNAPSHOT_STAGE) if snapshots else STAGES


def load_all(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    snapshots: bool = False,
    log_dir: str | None = None,
    note_seconds: float = PROGRESS_INTERVAL_SECONDS,
) -> DataFrame:
    """Run the market, comment and price loads in order, and return their shared run record.

    Comments and prices for events and outcomes added by the first stage are loaded in the same run.
    With `snapshots`, a price snapshot is taken at the end.
    """
    stages = _get_stages(snapshots)
    result = run_load(
        spark, "all", stages, input_dir, output_dir, run_time, log_dir, note_seconds
    )
    return run_summary(
        spark, log_dir or result.after.warehouse.root, result.run_id
    ).select(
        "run_type",
        "status",
        "markets_scraped",
        "outcomes_scraped",
        "comments_scraped",
        "tokens_processed",
        "points_stored",
        "error_count",
        "duration_ms",
    )


def restart_full_load(
    spark: SparkSession, input_dir: str, output_dir: str, snapshots: bool = False
) -> DataFrame:
    """Resume the latest full load in `output_dir` with its original run time.

    Stages committed by the interrupted attempt are kept; its uncommitted writes were never visible.
    Returns each table's row count before the first attempt and after the restart.
    """
    latest_run = get_latest_run(spark, output_dir, "all")
    if latest_run is None:
        raise ValueError(f"no full load was ever started in {output_dir}")
    stages = _get_stages(snapshots)
    after = run_load(
        spark, "all", stages, input_dir, output_dir, latest_run.run_time()
    ).after
    before = after.warehouse.snapshot(after.marks[STAGES[0].name]["version"] - 1)
    return _count_table_rows(before, "rows_before").join(
        _count_table_rows(after, "rows_after"), "table_name"
    )


def _count_table_rows(snapshot: Snapshot, count_col: str) -> DataFrame:
    def count_rows(table: tables.Table) -> DataFrame:
        # A checkpoint row can have a previous load's timestamp but no offset to resume from.
        row_count = F.count("last_offset" if table is tables.CHECKPOINTS else "*")
        return snapshot.read(table).agg(
            F.lit(table.name).alias("table_name"), row_count.alias(count_col)
        )

    return union_all(map(count_rows, LOADED_TABLES))
