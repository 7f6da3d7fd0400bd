"""Read the seven stored tables from a data directory or a warehouse.

Reports and ad-hoc SQL read through this module, so they work the same way on both the input and
the output of a load.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.runtime.scratch import resolve_output_dir
from oddsmill.sources import shapes, tables
from oddsmill.sources.tables import STORED_TABLES, StoredTable, Table
from oddsmill.sources.warehouse import Snapshot, Warehouse

TABLE_COUNTS_STATEMENT = "\nUNION ALL\n".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in STORED_TABLES
)


class TableReader:
    """Reader for the stored tables in a data directory. Warehouse reads share a single snapshot."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.snapshot: Snapshot = Warehouse(
            spark, data_dir, seed_dir=data_dir
        ).snapshot()
        self.spark = spark
        self.data_dir = data_dir

    @property
    def is_warehouse(self) -> bool:
        return self.snapshot.version > 0

    @cached_property
    def markets(self) -> DataFrame:
        markets_df = self._read(tables.MARKETS)
        if not self.is_warehouse:
            return markets_df
        markets_df = self._nest(
            markets_df, "event_ids", tables.EVENT_LINKS, F.col("event_id")
        )
        return self._nest(markets_df, "tag_ids", tables.TAG_LINKS, F.col("tag_id"))

    @cached_property
    def events(self) -> DataFrame:
        events_df = self._read(tables.EVENTS)
        if not self.is_warehouse:
            return events_df
        return events_df.join(
            self.snapshot.read(tables.CHECKPOINTS), "event_id", "left"
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        return self._read(tables.OUTCOMES)

    @cached_property
    def prices(self) -> DataFrame:
        return self._read(tables.PRICES).drop("seq")

    @cached_property
    def profiles(self) -> DataFrame:
        return self._read(tables.PROFILES)

    @cached_property
    def comments(self) -> DataFrame:
        comments_df = self._read(tables.COMMENTS).drop("record_no")
        if not self.is_warehouse:
            return comments_df
        reaction_struct = F.struct(*shapes.REACTION.columns)
        return self._nest(comments_df, "reactions", tables.REACTIONS, reaction_struct)

    @cached_property
    def trades(self) -> DataFrame:
        return self._read(tables.TRADES).drop("seq")

    @cached_property
    def reactions(self) -> DataFrame:
        """One row per reaction, with its ``comment_id``. Avoids aggregating by comment."""
        if self.is_warehouse:
            return self.snapshot.read(tables.REACTIONS)
        return self.comments.select("comment_id", F.inline("reactions"))

    @cached_property
    def event_links(self) -> DataFrame:
        """One row per ``market_id`` and linked ``event_id``."""
        if self.is_warehouse:
            return self.snapshot.read(tables.EVENT_LINKS)
        return self.markets.select(
            "market_id", F.explode("event_ids").alias("event_id")
        )

    def table(self, table: StoredTable) -> DataFrame:
        return getattr(self, table.name.removeprefix("stored_"))

    def _read(self, table: Table) -> DataFrame:
        if self.is_warehouse:
            return self.snapshot.read(table)
        return table.seed.read(self.spark, self.data_dir)

    def _nest(
        self,
        parent_df: DataFrame,
        array_column: str,
        child_table: Table,
        element: Column,
    ) -> DataFrame:
        """Add a sorted array of child values to each parent, joining on its first column (its ID)."""
        join_key = parent_df.columns[0]
        child_array = F.sort_array(F.collect_list(element)).alias(array_column)
        children_df = self.snapshot.read(child_table).groupBy(join_key).agg(child_array)
        return parent_df.join(children_df, join_key, "left").withColumn(
            array_column, F.coalesce(array_column, F.array())
        )


def ensure_table_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> str:
    """Return the path of a warehouse in which all of `table` is laid out for data skipping.

    A directory of stored tables is copied into `output_dir` on first use. An existing warehouse is
    used as is.
    """
    if TableReader(spark, data_dir).is_warehouse:
        return data_dir
    snapshot = Warehouse(
        spark, resolve_output_dir(spark, output_dir), seed_dir=data_dir
    ).snapshot()
    snapshot.require([table])
    if snapshot.leans_on_seed(table):
        snapshot.compact([table])
    return snapshot.warehouse.root


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register the stored tables as temp views (e.g. ``stored_markets``) and run a SQL statement.

    If `data_dir` is a warehouse, its own tables are also registered: ``tags``, ``positions``,
    ``quarantined_trades`` and so on.
    """
    reader = TableReader(spark, data_dir)
    for table in STORED_TABLES:
        reader.table(table).createOrReplaceTempView(table.name)
    if reader.is_warehouse:
        for table in reader.snapshot.tables():
            reader.snapshot.read(table).createOrReplaceTempView(table.name)
    return spark.sql(statement)


def sql_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each stored table, using the same code path as ad-hoc SQL."""
    return run_sql(spark, data_dir, TABLE_COUNTS_STATEMENT)


def export_tables(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Export a warehouse's latest version as seven plain Parquet tables and return row counts."""
    reader = TableReader(spark, data_dir)
    for table in STORED_TABLES:
        reader.table(table).write.parquet(table.path(output_dir))
    return sql_table_counts(spark, output_dir)
