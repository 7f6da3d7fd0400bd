"""Spark bucketed tables, which can be joined on the bucket key without being shuffled.

Bucket size is bounded, so the bucket count grows with the table. Once there are more buckets than
lookup keys, bucket pruning applies and the data scanned no longer grows with the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from oddsmill.runtime.files import HadoopPath
from oddsmill.sources.feeds import to_ddl_schema

# The bucket count quadruples when the average number of rows per bucket would exceed this.
BUCKET_ROWS = 2_000_000
# Spark allows at most 100,000 buckets.
_LEAST_BUCKETS, _MOST_BUCKETS = 4, 4**8


def choose_bucket_count(rows: int) -> int:
    num_buckets = _LEAST_BUCKETS
    while num_buckets * BUCKET_ROWS < rows and num_buckets < _MOST_BUCKETS:
        num_buckets *= 4
    return num_buckets


@dataclass(frozen=True)
class BucketedTable:
    """A table stored in the `loads` partitions under `root`, bucketed and sorted by `key`.

    Each partition is split into `buckets` files. Spark reads bucketing metadata only from its
    catalog, so the partitions are registered as an external table while in use. This needs no
    persistent metastore, and dropping the table deletes no files.
    """

    root: str
    columns: Mapping[str, str]
    key: str
    buckets: int
    loads: tuple[str, ...] = ()

    def with_rows(self, rows: DataFrame) -> BucketedTable:
        """Write `rows` to a new load partition and return a table that includes it."""
        load_id = uuid.uuid4().hex
        load_dir = HadoopPath(
            rows.sparkSession, f"{self.root}/_load={load_id}"
        ).absolute()
        cast_exprs = (
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        )
        # Repartition to match the bucketing so that each task writes one file.
        writer = self._like_buckets(rows.selectExpr(*cast_exprs)).write.bucketBy(
            self.buckets, self.key
        )
        with _temporary_table_name(rows.sparkSession) as name:
            writer.sortBy(self.key).saveAsTable(name, "parquet", path=load_dir)
        return replace(self, loads=(*self.loads, load_id))

    @contextmanager
    def opened(self, spark: SparkSession) -> Iterator[DataFrame]:
        """Yield a DataFrame of all rows, valid only within this context."""
        with _temporary_table_name(spark) as name:
            root = (
                HadoopPath(spark, self.root)
                .absolute()
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            spark.sql(
                f"""CREATE TABLE {name} ({to_ddl_schema(self.columns)}, _load STRING) USING parquet
                PARTITIONED BY (_load) CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS
                LOCATION '{root}'"""
            )
            if partition_specs := " ".join(
                f"PARTITION (_load = '{load_id}')" for load_id in self.loads
            ):
                spark.sql(f"ALTER TABLE {name} ADD {partition_specs}")
            yield spark.table(name).drop("_load")

    @contextmanager
    def matching(self, wanted: DataFrame, at_most: int) -> Iterator[DataFrame]:
        """Yield a DataFrame of the rows whose key is in `wanted`, valid only within this context.

        `at_most` is an upper bound on the number of lookup keys. Only those keys are shuffled: each
        task builds a hash table of one bucket's keys and probes it with that bucket's rows, without
        sorting. The table must therefore have at least ``choose_bucket_count(key count)`` buckets.
        """
        lookup_keys = self._like_buckets(wanted.select(self.key).distinct()).hint(
            "shuffle_hash"
        )
        with self.opened(wanted.sparkSession) as df:
            if at_most <= self.buckets:
                df = df.filter(self._is_among(wanted))
            yield df.join(lookup_keys, self.key, "left_semi")

    def _is_among(self, wanted: DataFrame) -> str:
        """Build a SQL IN predicate for the keys in `wanted`.

        Spark prunes buckets only for literals. Keys are hex-encoded so they need no escaping.
        """
        hex_keys = (
            wanted.selectExpr(f"hex(string({self.key}))").dropna().distinct().collect()
        )
        literals = (
            f"CAST(string(X'{hex_key}') AS {self.columns[self.key]})"
            for (hex_key,) in hex_keys
        )
        return f"{self.key} IN ({', '.join(literals)})" if hex_keys else "false"

    def _like_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.buckets, self.key)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"oddsmill_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
