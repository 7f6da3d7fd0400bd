"""Shared helpers for lookup queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.operators.joins import skew_join, union_all
from oddsmill.sources.stored import TableReader
from oddsmill.sources.tables import Table
from oddsmill.sources.warehouse import Snapshot

# Default time range for the representative queries.
WEEK_START = datetime(2025, 6, 1, tzinfo=timezone.utc)
WEEK_END = datetime(2025, 6, 8, tzinfo=timezone.utc)


def open_tables(
    spark: SparkSession, data_dir: str, *required_tables: Table
) -> Snapshot:
    tables = TableReader(spark, data_dir).snapshot
    tables.require(required_tables)
    return tables


def filter_by_values(rows: DataFrame, **wanted: object) -> DataFrame:
    """Apply an equality filter for each given column, skipping values that are None."""
    for name, value in wanted.items():
        if value is not None:
            rows = rows.filter(F.col(name) == value)
    return rows


def join_details(rows: DataFrame, details: DataFrame) -> DataFrame:
    """Left join `details` on its first column, appending its other columns to `rows`."""
    join_key, *detail_cols = details.columns
    return skew_join(rows, details, [join_key], "left").select(
        *rows.columns, *detail_cols
    )


def get_most_frequent_value(rows: DataFrame, column: str) -> str:
    """Return the most frequent non-null value (lowest on ties), or "" if there is none."""
    counts = rows.dropna(subset=column).groupBy(column).count()
    top_row = counts.orderBy(F.desc("count"), column).first()
    return top_row[column] if top_row else ""


def union_named_reads(**reads: DataFrame) -> DataFrame:
    """Union the DataFrames, labeling each row with its keyword name in ``read_by``."""
    return union_all(
        rows.select(F.lit(name).alias("read_by"), "*") for name, rows in reads.items()
    )
