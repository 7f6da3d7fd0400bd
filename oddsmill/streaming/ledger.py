"""Streaming updates to the run ledger from run log entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmill.ledger.runs import select_ledger_entries, summarize_runs
from oddsmill.sources.feeds import RUN_LOG
from oddsmill.sources.tables import RUN_LEDGER, Table
from oddsmill.sources.warehouse import Warehouse, replace
from oddsmill.streaming.runner import FILES_PER_BATCH, BatchContext, for_each_batch

LIVE_LEDGER = Table(
    "live_ledger",
    {
        name: sql_type
        for name, sql_type in RUN_LEDGER.columns.items()
        if name != "errors"
    },
    RUN_LEDGER.key,
)


def stream_run_ledger(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    seed_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate new log entries into the ledger and return it without error messages.

    Runs the batch ledger's aggregation on Spark's RocksDB state store. There is no watermark,
    because an entry may arrive before its run's start or days after its end. The loads' output
    directory can be used as `landing_dir`. The state partition count is fixed by the value of
    ``spark.sql.shuffle.partitions`` at the first start.
    """
    entries = RUN_LOG.read_stream(spark, landing_dir, files_per_batch)
    runs = summarize_runs(select_ledger_entries(entries))
    warehouse = Warehouse(spark, output_dir, seed_dir or landing_dir)

    def process_batch(updated_runs: DataFrame, _batch_id: int) -> None:
        BatchContext("ledger", warehouse).publish([replace(LIVE_LEDGER, updated_runs)])

    for_each_batch(runs, f"{output_dir}/streams/ledger", process_batch)
    return warehouse.snapshot().read(LIVE_LEDGER)
