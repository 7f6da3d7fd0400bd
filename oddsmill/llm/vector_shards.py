"""Search every shard of a vector index with every block of a query set.

Vectors are partitioned into shards and queries into blocks, both of bounded size. The shards are
written once to the shared checkpoint folder. Each task searches a stripe (a strided subset) of the
shard files for one query block, a shard at a time, and keeps only the running top-k rows. The index
is therefore never reshuffled, regardless of the number of blocks, and query-vector pairs are never
materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsmill.llm.storage import iter_parquet_rows
from oddsmill.llm.tasks import Columns, map_groups, compute_num_partitions
from oddsmill.operators.joins import skew_join
from oddsmill.runtime.scratch import materialize, materialize_with_metrics, save

Shard = dict[str, np.ndarray]
"""The flat arrays that make up one index shard, keyed by name."""

# Number of vector components per shard or block, and per stripe scanned by one task.
SHARD_VALUES, STRIPE_VALUES = 1 << 19, 1 << 28
# Shorter vectors are sized as if they had this width, which also bounds a shard's row count.
_MIN_WIDTH = 32
_MOST_TASKS = 100_000


class PartitionedVectors(NamedTuple):
    """Rows with a ``part`` column. Grouping by `key` gives `parts` groups of bounded size."""

    rows: DataFrame
    key: list[str]
    parts: int


def partition_vectors(
    vectors: DataFrame, values_per_part: int, group_cols: Sequence[str] = ()
) -> PartitionedVectors:
    """Hash-partition rows by id within each combination of ``width`` and `group_cols`."""
    keys = ["width", *group_cols]
    with_width = vectors.withColumn("width", F.size("vector"))
    num_values = F.count("*") * F.greatest("width", F.lit(_MIN_WIDTH))
    part_counts, metrics = materialize_with_metrics(
        with_width.groupBy(*keys).agg(
            F.ceil(num_values / values_per_part).alias("parts")
        ),
        parts=F.sum("parts"),
    )
    with_counts = skew_join(with_width, part_counts, keys, "inner")
    partitioned = with_counts.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    ).drop("parts")
    return PartitionedVectors(partitioned, [*keys, "part"], metrics["parts"] or 0)


class ShardFiles:
    """The files of a Parquet table that stores `count` shards, one per row."""

    def __init__(self, shards: DataFrame, count: int):
        self._files = sorted(shards.inputFiles())
        self.count = count

    def search(
        self,
        queries: PartitionedVectors,
        search_func: Callable[[pa.Table, Iterator[Shard]], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply `search_func` to every combination of query block and shard stripe."""
        sc = queries.rows.sparkSession.sparkContext
        stripes_for_size = compute_num_partitions(
            self.count * SHARD_VALUES, STRIPE_VALUES
        )
        stripes_for_parallelism = math.ceil(
            sc.defaultParallelism / max(queries.parts, 1)
        )
        num_stripes = max(
            1, min(max(stripes_for_size, stripes_for_parallelism), len(self._files))
        )
        broadcast_files = sc.broadcast(self._files)

        def search_stripe(block: pa.Table) -> Columns:
            return search_func(
                block,
                _read_shards(
                    broadcast_files.value[
                        block["part"][0].as_py() % num_stripes :: num_stripes
                    ]
                ),
            )

        first_part = F.col("part") * num_stripes
        replicated = queries.rows.withColumn(
            "part", F.explode(F.sequence(first_part, first_part + num_stripes - 1))
        )
        return _map_groups_round_robin(
            PartitionedVectors(replicated, queries.key, queries.parts * num_stripes),
            search_stripe,
            schema,
        )


class StoredShards(ShardFiles):
    """An index built by applying `build_shard` to each group of `vectors`, sorted by id.

    `array_types` maps the name of each shard array to its SQL element type. Pass a new `folder` to
    persist the shards beyond the session.
    """

    def __init__(
        self,
        vectors: PartitionedVectors,
        build_shard: Callable[[pa.Table], Shard],
        array_types: dict[str, str],
        folder: str | None = None,
    ):
        def build_shard_row(group: pa.Table) -> Columns:
            shard = build_shard(group.sort_by("vec_id"))
            return {name: [values.ravel()] for name, values in shard.items()}

        schema = ", ".join(
            f"{name} array<{sql_type}>" for name, sql_type in array_types.items()
        )
        shards = _map_groups_round_robin(vectors, build_shard_row, schema)
        super().__init__(
            save(shards, folder) if folder else materialize(shards), vectors.parts
        )


def rank_top_k(
    candidates: DataFrame,
    query_cols: Sequence[str],
    score_col: str,
    tiebreak_col: str,
    count: int,
) -> DataFrame:
    """Return the top `count` rows per query across all stripes, with a 1-based ``rank``."""
    window = Window.partitionBy(*query_cols).orderBy(F.desc(score_col), tiebreak_col)
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= count
    )


def _map_groups_round_robin(
    partitioned: PartitionedVectors, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group, assigning groups to tasks round-robin.

    Groups are small but compute-heavy, so they are not assigned by size.
    """
    num_tasks = min(max(partitioned.parts, 1), _MOST_TASKS)
    group_cols = (name for name in partitioned.key if name != "part")
    task_id = F.pmod(F.hash(*group_cols) + F.col("part"), F.lit(num_tasks)).cast("int")
    repartitioned = partitioned.rows.withColumn("task", task_id).repartitionById(
        num_tasks, "task"
    )
    return map_groups(repartitioned, ["task", *partitioned.key], func, schema)


def _read_shards(files: list[str]) -> Iterator[Shard]:
    for row in iter_parquet_rows(files):
        yield {name: row[name].flatten().to_numpy() for name in row.schema.names}
