"""Import a collector's database from a text dump, and export a warehouse in the same format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.operators.constraints import any_null
from oddsmill.operators.joins import union_all
from oddsmill.plans.full import LOADED_TABLES
from oddsmill.runtime.files import HadoopPath
from oddsmill.runtime.scratch import materialize_with_metrics, temporary_tables
from oddsmill.runtime.session import map_concurrently
from oddsmill.sources.dumps import read_dump, write_dump
from oddsmill.sources.stored import TableReader
from oddsmill.sources.tables import POSITIONS, TRADES, Table, columns
from oddsmill.sources.warehouse import TableChange, Commit, MissingTableError, Warehouse

DUMPED_TABLES = (*LOADED_TABLES, TRADES, POSITIONS)
DUMP_QUARANTINE = Table(
    "quarantined_dump_records",
    columns("STRING", "table_name file reason record"),
    ("table_name",),
)

# Columns that trace a row back to its feed. They do not exist in the collector's database.
_LINEAGE_COLUMNS = ("seq", "run_id", "record_no")
_IMPORT_MARKER = "dump-import"
_REPORT_SCHEMA = (
    "table_name STRING, dump_records BIGINT, imported BIGINT, quarantined BIGINT"
)


class IncompleteImportError(RuntimeError):
    """Raised when a table's row counts do not reconcile with its dump. Nothing is published."""


def get_dump_columns(table: Table) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in table.columns.items()
        if name not in _LINEAGE_COLUMNS
    }


def import_database_dump(
    spark: SparkSession, dump_dir: str, output_dir: str
) -> DataFrame:
    """Import a dump into a warehouse so loads and reads can resume where the database left off.

    The dump has a directory for each of the thirteen tables, in the format of
    `oddsmill.sources.dumps`. Values, ids and checkpoints are preserved, as are rows with dangling
    references. Records that cannot be parsed or have a null key go to
    ``quarantined_dump_records``. All tables are committed atomically, and only if each table's
    imported and quarantined counts add up to its dump count. Returns these counts per table.

    Importing again overwrites the previous import, or fails if a load has committed since.
    """
    before = Warehouse(spark, output_dir).snapshot()
    if before.version != before.marks.get(_IMPORT_MARKER, 0):
        raise ValueError(
            f"{output_dir} holds loaded rows, which an import would replace"
        )
    dump_path = HadoopPath(spark, dump_dir)
    if missing_tables := [
        table.name for table in DUMPED_TABLES if not (dump_path / table.name).exists()
    ]:
        raise MissingTableError(
            f"{dump_dir} has no folder for {', '.join(missing_tables)}"
        )
    commit = Commit(before)

    def import_table(table: Table) -> tuple[tuple, DataFrame]:
        parsed = read_dump(
            spark, get_dump_columns(table), (dump_path / table.name).path
        )
        reason = F.coalesce("reason", F.when(any_null(table.key), "missing_key"))
        validated = parsed.withColumns(
            {"reason": reason, "record": F.when(reason.isNotNull(), F.col("record"))}
        )
        records, metrics = materialize_with_metrics(
            validated, read=F.count("*"), rejected=F.count("reason")
        )
        valid_rows = table.completed(records.filter("reason IS NULL"))
        imported_count = commit.write(
            [TableChange(table, valid_rows, "false", is_whole_table=True)]
        )[table.name]
        if imported_count + metrics["rejected"] != metrics["read"]:
            raise IncompleteImportError(
                f"{table.name}: {imported_count} rows from {metrics}"
            )
        rejects = records.filter("reason IS NOT NULL").withColumn(
            "table_name", F.lit(table.name)
        )
        report_row = table.name, metrics["read"], imported_count, metrics["rejected"]
        return report_row, rejects.select(*DUMP_QUARANTINE.columns)

    with temporary_tables(spark):
        report_rows, rejects = zip(
            *map_concurrently(spark, import_table, DUMPED_TABLES)
        )
        commit.write(
            [
                TableChange(
                    DUMP_QUARANTINE, union_all(rejects), "false", is_whole_table=True
                )
            ]
        )
    commit.marks[_IMPORT_MARKER] = commit.version
    commit.publish()
    return spark.createDataFrame(list(report_rows), _REPORT_SCHEMA)


def export_database_dump(
    spark: SparkSession, data_dir: str, dump_dir: str
) -> DataFrame:
    """Export the tables in `data_dir` as a dump for `import_database_dump`; return row counts."""
    dump_tables(spark, TableReader(spark, data_dir).snapshot.read, dump_dir)
    return union_all(
        read_dump(
            spark, get_dump_columns(table), f"{dump_dir}/{table.name}"
        ).selectExpr(f"'{table.name}' AS table_name", "count(record) AS dump_records")
        for table in DUMPED_TABLES
    )


def dump_tables(
    spark: SparkSession, read_table: Callable[[Table], DataFrame], dump_dir: str
) -> None:
    def dump_table(table: Table) -> None:
        write_dump(
            read_table(table), get_dump_columns(table), f"{dump_dir}/{table.name}"
        )

    map_concurrently(spark, dump_table, DUMPED_TABLES)
