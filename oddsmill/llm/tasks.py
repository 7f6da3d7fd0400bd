"""Run NumPy code inside Spark tasks, on a bounded amount of text at a time."""

from __future__ import annotations

import io
import math
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from pathlib import Path
from typing import Any
from urllib.parse import quote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmill.llm.arrays import lengths_to_offsets
from oddsmill.llm.worker_memory import iter_with_cache_eviction, release_free_memory
from oddsmill.runtime.files import ManagedFolder
from oddsmill.runtime.scratch import get_scratch_root
from oddsmill.runtime.session import setting

Columns = Mapping[str, Any]
"""A columnar batch of results: maps each column name to a list, NumPy array or Arrow array."""

# Bytes of text processed at once. Intermediate arrays use about 20 times as much memory.
SLICE_BYTES = 1 << 20

_FAN_IN = 64
_PACKAGE_DIR = Path(__file__).absolute().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def compute_num_partitions(size: int | None, max_partition_size: int) -> int:
    """Return the number of partitions needed so that none exceeds `max_partition_size`."""
    return max(1, math.ceil((size or 0) / max_partition_size))


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most `size` bytes of ``text``; an oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
            )
            yield batch.slice(start, end - start)
            start = end


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(batches):
        for columns in func(batches):
            yield from pa.table(dict(columns), arrow_schema).to_batches()
        release_free_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each size-bounded slice of a DataFrame with a ``text`` column."""
    return map_partitions(
        df,
        lambda batches: iter_with_cache_eviction(
            map(func, slice_batches(batches, size))
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    key_columns: list[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    return df.groupBy(*key_columns).applyInArrow(
        lambda group: pa.table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key_columns: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by key; either side may be empty."""
    arrow_schema = _prepare_arrow_task(left.sparkSession, schema)
    # Re-alias the right columns to avoid ambiguous references when both sides share a source.
    cogrouped = left.groupBy(*key_columns).cogroup(
        right.toDF(*right.columns).groupBy(*key_columns)
    )
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.table(
            func(left_group, right_group), arrow_schema
        ),
        schema,
    )


def sum_arrays(df: DataFrame, key: str) -> DataFrame:
    """Sum the arrays of doubles in the binary column ``counts`` element-wise, grouped by `key`.

    Each task may contribute one array per key. A tree aggregation merges at most 64 at a time.
    """

    def sum_group(group: pa.Table) -> Columns:
        total = sum(np.frombuffer(counts.as_buffer()) for counts in group["counts"])
        return {
            key: group[key][:1],
            "branch": group["branch"][:1],
            "counts": [total.tobytes()],
        }

    df = df.select(key, F.spark_partition_id().cast("long").alias("branch"), "counts")
    num_branches = df.rdd.getNumPartitions()
    schema = df.schema.simpleString()
    while True:
        num_branches = compute_num_partitions(num_branches, _FAN_IN)
        rekeyed_df = df.withColumn("branch", F.col("branch") % num_branches)
        df = map_groups(rekeyed_df, [key, "branch"], sum_group, schema)
        if num_branches == 1:
            return df.drop("branch")


def rows_to_columns(rows: list[tuple], *column_names: str) -> Columns:
    """Transpose row tuples into a mapping of column name to values."""
    return {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as that query ends."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was already shipped as an archive."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    if context.master.partition("[")[0] == "local":
        paths = str(_PACKAGE_DIR.parent), context.environment.get("PYTHONPATH")
        context.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    else:
        folder = ManagedFolder(spark, get_scratch_root(spark), "library")
        archive_name = f"{_PACKAGE_DIR.name}.zip"
        folder.create_file(archive_name, _archive_sources())
        context.addPyFile(quote((folder / archive_name).absolute(), safe=":/@"))
    _contexts_with_package.add(context)


def _archive_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    return buffer.getvalue()
