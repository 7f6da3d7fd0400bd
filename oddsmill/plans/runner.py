"""Shared load orchestration: run tracking, one commit per stage, quarantine and safe restarts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import DEFAULT_RUN_TIME, epoch_ms
from oddsmill.ledger.progress import PROGRESS_INTERVAL_SECONDS, metered
from oddsmill.ledger.recorder import Run, get_latest_run, recorded_run
from oddsmill.operators.joins import matching, skew_join
from oddsmill.runtime.scratch import resolve_output_dir, temporary_tables
from oddsmill.runtime.session import map_concurrently, run_concurrently
from oddsmill.sources.feeds import Feed, deduplicate_lines
from oddsmill.sources.tables import StoredTable, Table, quarantine_table
from oddsmill.sources.warehouse import (
    TableChange,
    Commit,
    Snapshot,
    Warehouse,
    append,
    replace,
)

logger = logging.getLogger(__name__)

Counters = dict[str, int]


@dataclass(frozen=True)
class Stage:
    """One step of a load.

    `apply` takes the commit to write to, the lines of `feed` and the run time, and returns the
    stage's counters. `progress` names the counter of completed items, and `items` returns all
    items to process, if known. `needs` lists the required tables, without which the stage would
    ignore all its input. `variant` distinguishes stages that share a name but do different work.
    """

    name: str
    feed: Feed | None
    apply: Callable[[Commit, DataFrame | None, datetime], Counters]
    progress: str
    needs: Sequence[Table] = ()
    items: Callable[[Snapshot], DataFrame] | None = None
    variant: str = ""

    def begin(self, run: Run, snapshot: Snapshot) -> None:
        run.begin(self.name, self.items(snapshot).count() if self.items else None)
        snapshot.require(self.needs)

    def end(
        self, run: Run, snapshot: Snapshot, base_version: int, counters: Counters
    ) -> None:
        """Log the stage's counters and report errors from lines quarantined after `base_version`."""
        run.progress(counters.get(self.progress, 0))
        if self.feed and snapshot.writers_after(
            base_version, quarantine_table(self.feed)
        ):
            rejects = snapshot.written_after(base_version, quarantine_table(self.feed))
            run.report_errors(self.name, rejects.filter("is_error"))
        run.count(self.name, counters)
        logger.info("stage %s: %s", self.name, counters)


@dataclass(frozen=True)
class LoadResult:
    """The snapshots before and after a completed load, and its run id if a run was recorded."""

    before: Snapshot
    after: Snapshot
    run_id: int | None = None

    def written(self, table: Table) -> DataFrame:
        """Return the rows that this load inserted or replaced."""
        return self.after.written_after(self.before.version, table)

    def appended(self, table: Table) -> DataFrame:
        """Return all rows of a table this load only appends to; ``is_new`` flags the added rows."""
        existing = self.before.read(table).withColumn("is_new", F.lit(False))
        return existing.union(self.written(table).withColumn("is_new", F.lit(True)))


def _open_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> Snapshot:
    return Warehouse(
        spark, resolve_output_dir(spark, output_dir), seed_dir=input_dir
    ).snapshot()


def update_tables(
    spark: SparkSession,
    feed: Feed,
    build_changes: Callable[[Snapshot, DataFrame], Iterable[TableChange]],
    input_dir: str,
    output_dir: str | None,
) -> LoadResult:
    """Build table changes from a feed's lines and publish them without recording a run."""
    before = _open_tables(spark, input_dir, output_dir)
    with temporary_tables(spark):
        return LoadResult(
            before, before.publish(build_changes(before, feed.read(spark, input_dir)))
        )


def run_load(
    spark: SparkSession,
    run_type: str,
    stages: Sequence[Stage],
    input_dir: str,
    output_dir: str | None,
    run_time: datetime,
    log_dir: str | None = None,
    note_seconds: float = PROGRESS_INTERVAL_SECONDS,
) -> LoadResult:
    """Run stages in order as one recorded run; each reads the previous stage's published snapshot.

    Rejected records never fail a run. An exception fails it and is re-raised. On restart after an
    incomplete run, stages already published with the same input and run time are skipped.
    The run is logged in the output directory, or in `log_dir` if several warehouses share one.
    Each stage logs its progress there every `note_seconds` seconds.
    """
    before = snapshot = _open_tables(spark, input_dir, output_dir)
    log_dir = log_dir or snapshot.warehouse.root
    previous_run = get_latest_run(spark, log_dir, run_type)
    is_restart = previous_run is not None and previous_run.status() != "completed"
    with recorded_run(spark, log_dir, run_type, run_time) as run:
        for stage in stages:
            stage.begin(run, snapshot)
            request = {
                "variant": stage.variant,
                "run_time_ms": epoch_ms(run_time),
                "feed": stage.feed
                and stage.feed.locate(spark, input_dir).fingerprint(),
            }
            if (
                is_restart
                and snapshot.marks.get(stage.name, {}).get("request") == request
            ):
                logger.info("stage %s was published before the restart", stage.name)
            else:
                with temporary_tables(spark), metered(spark, run, note_seconds):
                    snapshot = _publish_stage(
                        snapshot, stage, request, input_dir, run_time
                    )
            # Read the result from the commit metadata so stages skipped on restart are logged too.
            stage_metadata = snapshot.marks[stage.name]
            stage.end(
                run, snapshot, stage_metadata["version"] - 1, stage_metadata["counters"]
            )
    return LoadResult(before, snapshot, run.run_id)


def run_stage(
    spark: SparkSession,
    stage: Stage,
    input_dir: str,
    output_dir: str | None,
    run_time: datetime,
    note_seconds: float = PROGRESS_INTERVAL_SECONDS,
) -> LoadResult:
    """Run a single stage as a recorded run, using the stage name as the run type."""
    return run_load(
        spark, stage.name, [stage], input_dir, output_dir, run_time, None, note_seconds
    )


def ensure_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    stage: Stage,
    seed_tables: Iterable[tuple[Table, StoredTable]] = (),
) -> str:
    """Return `data_dir` if it is a warehouse; otherwise run `stage` into one and return its path.

    In a new warehouse, each table in `seed_tables` is first seeded from its paired stored table.
    """
    if Warehouse(spark, data_dir).snapshot().version:
        return data_dir
    snapshot = _open_tables(spark, data_dir, output_dir)
    seed_changes = [
        append(table, table.completed(source.read(spark, data_dir)))
        for table, source in seed_tables
    ]
    if seed_changes and not snapshot.version:
        snapshot.publish(seed_changes)
    run_stage(spark, stage, data_dir, snapshot.warehouse.root, DEFAULT_RUN_TIME)
    return snapshot.warehouse.root


def _publish_stage(
    snapshot: Snapshot, stage: Stage, request: dict, input_dir: str, run_time: datetime
) -> Snapshot:
    commit = Commit(snapshot)
    lines = stage.feed.read(snapshot.warehouse.spark, input_dir) if stage.feed else None
    counters = stage.apply(commit, lines, run_time)
    commit.marks[stage.name] = {
        "request": request,
        "version": commit.version,
        "counters": counters,
    }
    return commit.publish()


def write_and_count(
    commit: Commit,
    change_builders: Sequence[Callable[[], TableChange]],
    get_counters: Callable[[], Counters],
) -> Counters:
    """Write table changes and compute the counters concurrently, returning the counters.

    Each change is written as soon as it is planned, so the cluster does not idle on a wide plan.
    """
    spark = commit.base.warehouse.spark

    def write_changes() -> None:
        map_concurrently(
            spark, lambda build_change: commit.write([build_change()]), change_builders
        )

    return run_concurrently(spark, get_counters, write_changes)[0]


def build_quarantine_rows(
    rejected: DataFrame, entity_id_column: str, is_error: Column | bool
) -> DataFrame:
    """Select the quarantine columns from rejected rows, which must have ``seq`` and ``reason``."""
    return rejected.select(
        "seq",
        F.col(entity_id_column).alias("entity_id"),
        "reason",
        F.lit(is_error).alias("is_error"),
    )


def quarantine(
    snapshot: Snapshot, feed: Feed, lines: DataFrame, rejects: DataFrame
) -> TableChange:
    """Build a change that quarantines the validated `lines` in `rejects` and releases the rest.

    `rejects` has the schema returned by `build_quarantine_rows`. Joining back to the few rejected
    payloads is cheaper than carrying every payload through the load.
    """
    table = quarantine_table(feed)
    rejected = deduplicate_lines(
        skew_join(lines.select(*feed.columns), rejects, ["seq"], "inner")
    )
    revalidated_keys = matching(
        lines.select(*table.key), snapshot.read(table), table.key
    )
    return replace(table, rejected, cleared=revalidated_keys)
