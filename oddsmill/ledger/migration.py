"""Migrate ledger files from older schemas to the current one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.operators.joins import union_all
from oddsmill.runtime.scratch import resolve_output_dir
from oddsmill.sources.feeds import COUNTERS
from oddsmill.sources.tables import RUN_LEDGER, Table
from oddsmill.sources.warehouse import Commit, Warehouse, replace

MIGRATED_LEDGER = Table(
    "migrated_ledger", {**RUN_LEDGER.columns, "layout": "STRING"}, ("run_id",)
)


class MigrationError(RuntimeError):
    """Raised when the migration would lose or duplicate a run. Nothing is published."""


def merge_ledger_layouts(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Union ledgers keyed by layout name, filling missing counter columns with 0."""
    return union_all(
        ledger.withColumns(
            {
                name: F.lit(0).cast("long")
                for name in COUNTERS
                if name not in ledger.columns
            }
            | {"layout": F.lit(layout)}
        )
        for layout, ledger in ledgers.items()
    )


def migrate_ledger(
    spark: SparkSession, old_dir: str, new_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the old and current ledger directories into a single table of all runs.

    Each directory is read with the schema of its own files. The migration is idempotent.
    """
    runs = merge_ledger_layouts(
        {"old": spark.read.parquet(old_dir), "new": spark.read.parquet(new_dir)}
    )
    commit = Commit(Warehouse(spark, resolve_output_dir(spark, output_dir)).snapshot())
    written_count = commit.write([replace(MIGRATED_LEDGER, runs)])[MIGRATED_LEDGER.name]
    expected_count = runs.select("run_id").distinct().count()
    if written_count != expected_count:
        raise MigrationError(
            f"the folders hold {expected_count} runs, but {written_count} rows were written"
        )
    return commit.publish().read(MIGRATED_LEDGER)
