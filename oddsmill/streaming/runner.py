"""Shared streaming runner: read the available files, commit after each micro-batch, then stop.

Spark's checkpoint tracks which files have been read. Replaying a batch after a crash or receiving a
duplicate line has no effect, because every merge orders by ``seq`` rather than by arrival.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddsmill.ledger.progress import BatchProgressReporter
from oddsmill.ledger.recorder import recorded_run
from oddsmill.plans.runner import Stage
from oddsmill.runtime.scratch import temporary_tables
from oddsmill.runtime.session import setting
from oddsmill.sources.tables import Table
from oddsmill.sources.warehouse import TableChange, Commit, Warehouse

FILES_PER_BATCH = 1000

# Late data is never dropped, so state is retained indefinitely and must be stored off the heap.
_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class BatchContext:
    """The snapshots that one micro-batch of the named stream reads, and the `commit` it writes to.

    `start` is the snapshot from when the stream first started, and `now` is the current snapshot.
    `run_began` is the version at the start of this run, and `last_batch` is the version committed
    by the stream's previous batch.
    """

    def __init__(self, stream: str, warehouse: Warehouse, run_start_version: int = 0):
        self.stream = stream
        self.run_began = run_start_version
        self.now = warehouse.snapshot()
        start_version = self.now.marks.get(f"{stream}-stream")
        self.start = (
            self.now if start_version is None else warehouse.snapshot(start_version)
        )
        self.last_batch = self.now.marks.get(f"{stream}-batch", self.start.version)
        self.commit = Commit(self.now, stream)

    def publish(self, changes: Sequence[TableChange]) -> dict[str, int]:
        """Commit the changes and return the number of counted rows per table."""
        self.commit.marks[f"{self.stream}-stream"] = self.start.version
        self.commit.marks[f"{self.stream}-batch"] = self.commit.version
        row_counts = self.commit.write(changes)
        self.commit.publish()
        return row_counts


@dataclass(frozen=True)
class Stream:
    """A streaming load that uses the feed, required tables and run logging of `stage`.

    `prepare` is applied to the streaming DataFrame, so its plan is built once and can be stateful.
    `merge` returns the table changes for one micro-batch. Each entry in `counters` sums the row
    counts collected while writing a table, so no data has to be read back.
    """

    name: str
    stage: Stage
    merge: Callable[[DataFrame, BatchContext, datetime], Sequence[TableChange]]
    counters: Mapping[str, Table]
    prepare: Callable[[DataFrame], DataFrame] = lambda lines: lines

    def run(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        seed_dir: str | None,
        run_time: datetime,
        files_per_batch: int,
        log_dir: str | None,
    ) -> BatchContext:
        """Merge the files landed since the last run in micro-batches, logged as a single run.

        A new warehouse is seeded from the tables in `seed_dir`, which defaults to `landing_dir`. If
        a required table is missing, the run fails before consuming any files. The run log goes to
        `output_dir`, unless a `log_dir` shared by sequential jobs is given.
        """
        warehouse = Warehouse(spark, output_dir, seed_dir or landing_dir)
        initial_snapshot = warehouse.snapshot()
        with recorded_run(
            spark, log_dir or output_dir, self.stage.name, run_time
        ) as run:
            reporter = BatchProgressReporter(run, self.stage.progress)

            def process_batch(batch_df: DataFrame, batch_id: int) -> None:
                context = BatchContext(self.name, warehouse, initial_snapshot.version)
                row_counts = context.publish(self.merge(batch_df, context, run_time))
                counts = {
                    name: row_counts[table.name]
                    for name, table in self.counters.items()
                }
                reporter.count(batch_id, counts)

            self.stage.begin(run, initial_snapshot)
            stream_df = self.prepare(
                self.stage.feed.read_stream(spark, landing_dir, files_per_batch)
            )
            with reporter.listening(spark):
                for_each_batch(
                    stream_df,
                    f"{output_dir}/streams/{self.name}",
                    process_batch,
                    reporter.query_name,
                )
            context = BatchContext(self.name, warehouse)
            self.stage.end(
                run, context.now, initial_snapshot.version, reporter.counters
            )
        return context


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    query_name: str | None = None,
) -> None:
    """Call `process_batch` with each available micro-batch and its id, then stop."""
    spark = stream_df.sparkSession

    def process_with_temp_tables(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_with_temp_tables).trigger(
        availableNow=True
    )
    # A query copies the session config when it starts. With changelog checkpointing, the cost of
    # saving state is proportional to what each batch changed.
    with (
        setting(
            spark, "spark.sql.streaming.stateStore.providerClass", _STATE_STORE_PROVIDER
        ),
        setting(
            spark,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
    ):
        query = writer.start(
            outputMode="update", queryName=query_name, checkpointLocation=checkpoint_dir
        )
    query.awaitTermination()
