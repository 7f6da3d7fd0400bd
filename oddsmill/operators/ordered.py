"""Running totals and ranks within groups of any size.

A plain window sorts each group in one task. Here, large groups are range-partitioned into
consecutive chunks. Each chunk is processed independently, starting from the aggregate of the
preceding chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.operators.joins import skew_join, union_all
from oddsmill.runtime.scratch import materialize, materialize_with_metrics

CHUNK_COLUMN = "chunk"
# Groups with more rows than this are split into chunks. The value does not affect results.
MAX_UNSPLIT_GROUP_ROWS = 10_000


class Chunked(NamedTuple):
    """Rows with a ``chunk`` number that is non-decreasing in each group's sort order."""

    rows: DataFrame
    of_cut_groups: DataFrame | None
    """The subset of `rows` from groups that were split, or None if there are none."""


class RunningAggregate(NamedTuple):
    """A running aggregate of `value`. `combine` must be ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[str], Column]
    value: Column


def split_into_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    whole_group_rows: int = MAX_UNSPLIT_GROUP_ROWS,
) -> Chunked:
    """Split large groups by range partitioning. Without `keys`, all rows form one large group.

    `rows` is read several times, so it should be a scan or a materialized table.
    """

    def assign_chunks(df: DataFrame) -> DataFrame:
        # Range bounds are resampled for each query, so materialize to keep the chunks stable.
        partitioned = df.repartitionByRange(*keys, *order)
        return materialize(partitioned.withColumn(CHUNK_COLUMN, F.spark_partition_id()))

    if not keys:
        chunks = assign_chunks(rows)
        return Chunked(chunks, chunks)
    # Structs with null fields compare equal, so wrapping the keys makes the joins null-safe.
    keyed = rows.withColumn("group", F.struct(*keys))
    sizes = keyed.groupBy("group").count().filter(F.col("count") > whole_group_rows)
    large_groups, metrics = materialize_with_metrics(
        sizes.select("group"), groups=F.count("*")
    )
    if not metrics["groups"]:
        return Chunked(rows.withColumn(CHUNK_COLUMN, F.lit(0)), None)
    chunks = assign_chunks(
        skew_join(keyed, large_groups, ["group"], "left_semi").drop("group")
    )
    unsplit = skew_join(keyed, large_groups, ["group"], "left_anti").drop("group")
    return Chunked(
        unsplit.withColumn(CHUNK_COLUMN, F.lit(0)).unionByName(chunks), chunks
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    measures: Mapping[str, RunningAggregate],
    *,
    include_current: bool = True,
    whole_group_rows: int = MAX_UNSPLIT_GROUP_ROWS,
) -> DataFrame:
    """Add a per-group running aggregate for each measure, optionally excluding the current row."""
    with_values = rows.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    chunked = split_into_chunks(with_values, keys, order, whole_group_rows)
    aggregates = {name: measure.combine(name) for name, measure in measures.items()}
    result = chunked.rows.withColumn("is_row", F.lit(True))
    if chunked.of_cut_groups is not None:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(CHUNK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        initial_values = (
            chunked.of_cut_groups.groupBy(*keys, CHUNK_COLUMN)
            .agg(*(agg.alias(name) for name, agg in aggregates.items()))
            .withColumns(
                {name: agg.over(preceding_window) for name, agg in aggregates.items()}
            )
        )
        result = union_all([result, initial_values.withColumn("is_row", F.lit(False))])
    running_window = (
        Window.partitionBy(*keys, CHUNK_COLUMN)
        .orderBy("is_row", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    result = result.withColumns(
        {name: agg.over(running_window) for name, agg in aggregates.items()}
    )
    return result.filter("is_row").drop("is_row", CHUNK_COLUMN)


def row_count() -> RunningAggregate:
    """Return a running aggregate that numbers rows from 1."""
    return RunningAggregate(F.sum, F.lit(1).cast("long"))
