"""Table compaction: merge the directories written by incremental loads without changing any data.

Every load adds small files to a table, and replaced rows require a join at read time. Compaction
rewrites the current rows in the table's layout. The new files are read back and validated against
the old ones before publishing, so an interruption or failure leaves readers on the old files.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from oddsmill.runtime.session import map_concurrently, run_concurrently
from oddsmill.sources.tables import Table
from oddsmill.sources.trade_index import rebuild_index_if_stale
from oddsmill.sources.warehouse import Commit, Snapshot, Warehouse

_REPORT_SCHEMA = (
    "table_name STRING, folders_before INT, folders_after INT, files_before INT, files_after INT,"
    " rows_before BIGINT, rows_after BIGINT"
)


class RowMismatchError(RuntimeError):
    """Raised when a table's rewritten rows differ from the originals. Nothing is published."""


class TableStats(NamedTuple):
    """A table's directory, file and row counts, plus an order-independent checksum of its rows."""

    folders: int
    files: int
    rows: int
    digest: Decimal | None


def compute_table_stats(tables: Snapshot, table: Table) -> TableStats:
    """Compute stats in a single scan, shuffling one row per task. A seed counts as a directory."""
    # Spark's hash functions skip nulls and do not support map types.
    hash_inputs = (
        f"isnull({name}), {f'to_json({name})' if 'MAP<' in sql_type.upper() else name}"
        for name, sql_type in table.columns.items()
    )
    df = tables.read(table)
    checksum_expr = f"sum(CAST(xxhash64({', '.join(hash_inputs)}) AS DECIMAL(28, 0)))"
    folder_count = tables.folder_count(table) + tables.leans_on_seed(table)
    return TableStats(
        folder_count,
        len(df.inputFiles()),
        *df.selectExpr("count(*)", checksum_expr).first(),
    )


def compact_tables(
    spark: SparkSession, data_dir: str, min_folders: int = 16, tables: str | None = None
) -> DataFrame:
    """Compact the warehouse tables that have at least `min_folders` load directories.

    With ``min_folders=0``, the warehouse's seed tables are copied in as well. If `tables` is a
    comma-separated list of names, only those tables are compacted, regardless of directory count.
    Nothing is deleted, so earlier versions remain readable. Returns the directory, file and row
    counts of each table before and after compaction.
    """
    snapshot = Warehouse(spark, data_dir).snapshot()
    if not snapshot.version:
        raise ValueError(f"nothing has been loaded into {data_dir}")
    selected_tables = _select_tables_to_compact(snapshot, min_folders, tables)
    commit = Commit(snapshot)

    def rewrite_table(table: Table) -> TableStats:
        before, _ = run_concurrently(
            spark,
            lambda: compute_table_stats(snapshot, table),
            lambda: commit.rewrite(table),
        )
        return before

    stats_before = map_concurrently(spark, rewrite_table, selected_tables)
    stats_after = map_concurrently(
        spark,
        lambda table: compute_table_stats(commit.so_far(), table),
        selected_tables,
    )
    report = []
    for table, old, new in zip(selected_tables, stats_before, stats_after):
        if (old.rows, old.digest) != (new.rows, new.digest):
            raise RowMismatchError(f"{table.name} would go from {old} to {new}")
        counts = old.folders, new.folders, old.files, new.files, old.rows, new.rows
        report.append((table.name, *counts))
    if selected_tables:
        rebuild_index_if_stale(commit.publish())
    return spark.createDataFrame(report, _REPORT_SCHEMA)


def _select_tables_to_compact(
    snapshot: Snapshot, min_folders: int, table_names: str | None
) -> list[Table]:
    tables_by_name = {table.name: table for table in snapshot.tables()}
    if table_names is None:
        return [
            table
            for table in tables_by_name.values()
            if snapshot.folder_count(table) >= min_folders
        ]
    requested = {name.strip() for name in table_names.split(",")}
    if unknown := sorted(requested - tables_by_name.keys()):
        raise ValueError(
            f"{snapshot.warehouse.root} has no table named {', '.join(unknown)}"
        )
    return [tables_by_name[name] for name in sorted(requested)]
