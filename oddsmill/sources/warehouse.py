"""A warehouse of Parquet tables with atomic multi-table commits.

A load writes only inserted or replaced rows, into new directories under ``tables/``. It then
creates a numbered JSON manifest under ``versions/`` that lists the directories of every table.
Readers use the latest manifest, so they never see a partial load, and a failed load needs no
rollback.

Seed tables are read in place and are never copied or modified, so write volume scales with the
feed rather than the table history. Each directory is partitioned and sorted according to its
table's `Layout`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import timestamp_literal, add_millis
from oddsmill.runtime.files import HadoopPath
from oddsmill.runtime.scratch import NO_SUCCESS_MARKER_OPTIONS
from oddsmill.runtime.session import map_concurrently
from oddsmill.sources.feeds import to_ddl_schema
from oddsmill.sources.layouts import Layout
from oddsmill.sources.tables import STORED_TABLES, WAREHOUSE_TABLES, Table

# Metadata on every written row: the version and stream that wrote it, whether it supersedes
# earlier rows with the same key, whether it is only a tombstone, and its partition.
_LINEAGE_COLUMNS = {"_version": "BIGINT", "_stream": "STRING"}
_METADATA_COLUMNS = _LINEAGE_COLUMNS | {
    "_supersedes": "BOOLEAN",
    "_cleared": "BOOLEAN",
    "_part": "INT",
}
# Broadcast up to this many superseding keys to avoid shuffling the table on read.
_MAX_BROADCAST_KEYS = 200_000

_PruningFilter = Callable[[DataFrame], DataFrame]


class ConcurrentLoadError(RuntimeError):
    """Another job committed first. None of this commit is visible, so it is safe to retry."""


class MissingTableError(FileNotFoundError):
    """A required table has no seed data and has never been loaded."""


@dataclass(frozen=True)
class TableChange:
    """A pending write to one table. Create it with `append`, `replace` or `overwrite`."""

    table: Table
    rows: DataFrame
    supersedes: str
    cleared: DataFrame | None = None
    is_whole_table: bool = False
    counted: str = "true"
    clears: str = "false"

    def counting(self, condition: str) -> TableChange:
        """Return a copy for which `Commit.write` counts only rows matching the SQL condition."""
        return TableChange(**vars(self) | {"counted": condition})

    def clearing(self, condition: str) -> TableChange:
        """Return a copy that writes rows matching the SQL condition as tombstones."""
        return TableChange(**vars(self) | {"clears": condition})


def append(
    table: Table, rows: DataFrame, cleared: DataFrame | None = None
) -> TableChange:
    """Append `rows`, first deleting the existing rows for any keys in `cleared`."""
    return TableChange(table, rows, "false", cleared)


def replace(
    table: Table,
    rows: DataFrame,
    cleared: DataFrame | None = None,
    only_where: str = "true",
) -> TableChange:
    """Upsert `rows`, replacing all existing rows with their keys, and delete keys in `cleared`.

    When most keys are known to be new, use the SQL condition `only_where` to select the rows that
    replace existing ones. The rest are appended, which adds no merge cost on read.
    """
    return TableChange(table, rows, only_where, cleared)


def overwrite(table_name: str, rows: DataFrame) -> TableChange:
    """Overwrite the entire table with `rows`, such as an audit's latest findings."""
    table = Table(table_name, dict(rows.dtypes), tuple(rows.columns[:1]))
    return TableChange(table, rows, "false", is_whole_table=True)


class TablePart(NamedTuple):
    """A directory of Parquet files that one version added to one table."""

    folder: str
    version: int
    superseding_rows: int
    stream: str | None = None


@dataclass
class Manifest:
    """The contents of a version file. `marks` holds job progress, committed with the data."""

    version: int = 0
    seed_dir: str | None = None
    seeds: list[str] = field(default_factory=list)
    compacted: list[str] = field(default_factory=list)
    definitions: dict[str, dict[str, Any]] = field(default_factory=dict)
    parts: dict[str, list[TablePart]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.parts = {
            name: [TablePart(*part) for part in parts]
            for name, parts in self.parts.items()
        }


class Warehouse:
    """A warehouse stored at `root`. A new one is seeded from the tables found in `seed_dir`."""

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.versions = HadoopPath(spark, f"{root}/versions")
        self._seed_dir = seed_dir
        # Seeds are immutable, so list their files and build their plans only once.
        self.seed_rows: dict[str, DataFrame] = {}

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version` (default: latest). Version 0 holds only seed data."""
        latest_file = self.versions.last_name("*.json")
        if latest_file is None:
            return Snapshot(self, self._first_manifest())
        file_name = _version_file_name(version) if version else latest_file
        manifest = Manifest(**json.loads((self.versions / file_name).read_text()))
        if version == 0:
            manifest = Manifest(seed_dir=manifest.seed_dir, seeds=manifest.seeds)
        return Snapshot(self, manifest)

    def _first_manifest(self) -> Manifest:
        if self._seed_dir is None:
            return Manifest()
        seed_path = HadoopPath(self.spark, self._seed_dir)
        seeds = [
            seed.name
            for seed in STORED_TABLES
            if (seed_path / f"{seed.name}.parquet").exists()
        ]
        return Manifest(seed_dir=seed_path.absolute(), seeds=seeds)


@dataclass(frozen=True)
class Snapshot:
    """A view of all tables at one version, isolated from later loads."""

    warehouse: Warehouse
    manifest: Manifest

    @property
    def version(self) -> int:
        return self.manifest.version

    @property
    def marks(self) -> dict[str, Any]:
        return self.manifest.marks

    def tables(self) -> list[Table]:
        """Return the standard tables and any job-defined ones, such as stream state tables."""
        custom_tables = {
            name: Table(
                name,
                spec["columns"],
                tuple(spec["key"]),
                layout=Layout(**spec["layout"]),
            )
            for name, spec in self.manifest.definitions.items()
        }
        return list(
            (custom_tables | {table.name: table for table in WAREHOUSE_TABLES}).values()
        )

    def folder_count(self, table: Table) -> int:
        return len(self.manifest.parts.get(table.name, []))

    def require(self, tables: Iterable[Table]) -> None:
        """Raise if a table that expects a seed was never seeded or loaded. Empty tables pass."""
        for table in tables:
            if table.seed and not (
                self.leans_on_seed(table) or table.name in self.manifest.parts
            ):
                raise MissingTableError(
                    f"{self.warehouse.root} has no {table.name}, "
                    f"and {self.manifest.seed_dir} holds no {table.seed.name}.parquet to start from"
                )

    def leans_on_seed(self, table: Table) -> bool:
        has_seed = table.seed is not None and table.seed.name in self.manifest.seeds
        return has_seed and table.name not in self.manifest.compacted

    def writers_after(self, version: int, table: Table) -> set[str | None]:
        """Return the streams that wrote to `table` after `version`, with None for other jobs."""
        parts = self.manifest.parts.get(table.name, [])
        return {part.stream for part in parts if part.version > version}

    def read(self, table: Table) -> DataFrame:
        return self._rows(table).drop(*_METADATA_COLUMNS)

    def read_with_origin(self, table: Table, after: int = -1) -> DataFrame:
        """Read as `written_after` does, keeping lineage columns ``_version`` and ``_stream``."""
        return self._rows(table, after).drop(
            *_METADATA_COLUMNS.keys() - _LINEAGE_COLUMNS.keys()
        )

    def read_between(
        self, table: Table, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read rows from `start` (inclusive) to `end` (exclusive), with partition pruning."""
        df = self._rows(table)
        time_col = F.col(table.layout.by)
        partition = table.layout.partition
        if start is not None:
            lower_bound = timestamp_literal(start)
            df = df.filter(
                (time_col >= lower_bound) & (F.col("_part") >= partition(lower_bound))
            )
        if end is not None:
            upper_bound = add_millis(timestamp_literal(end), -1)
            df = df.filter(
                (time_col <= upper_bound) & (F.col("_part") <= partition(upper_bound))
            )
        return df.drop(*_METADATA_COLUMNS)

    def read_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `df` map to."""
        return self.read_partitions(table, df.select(table.layout.partition()))

    def read_partitions(self, table: Table, partition_ids: DataFrame) -> DataFrame:
        """Read the partitions listed in a one-column DataFrame. The layout bounds their count."""
        # Dynamic partition pruning applies only when the broadcast side has a filter.
        distinct_ids = F.broadcast(
            partition_ids.toDF("_part").filter("_part >= 0").distinct()
        )
        df = self._rows(
            table, prune=lambda scan: scan.join(distinct_ids, "_part", "left_semi")
        )
        return df.drop(*_METADATA_COLUMNS)

    def written_after(self, version: int, table: Table) -> DataFrame:
        """Return the current rows of `table` that were inserted or replaced after `version`."""
        return self._rows(table, after=version).drop(*_METADATA_COLUMNS)

    def publish(self, changes: Iterable[TableChange]) -> Snapshot:
        """Write `changes` and commit them as the next version."""
        commit = Commit(self)
        commit.write(changes)
        return commit.publish()

    def compact(self, tables: Iterable[Table]) -> Snapshot:
        """Compact each table, including its seed data, into a single directory."""
        commit = Commit(self)
        for table in tables:
            commit.rewrite(table)
        return commit.publish()

    def _rows(
        self, table: Table, after: int = -1, prune: _PruningFilter = lambda scan: scan
    ) -> DataFrame:
        """Return current rows written by versions later than `after`; the seed is version 0."""
        parts = [
            part
            for part in self.manifest.parts.get(table.name, [])
            if part.version > after
        ]
        include_seed = after < 0 and self.leans_on_seed(table)
        if include_seed and not parts:
            return prune(self._seed_rows(table))
        df = prune(self._part_rows(table, parts)).filter(
            f"NOT _cleared AND _version > {after}"
        )
        if include_seed:
            df = prune(self._seed_rows(table)).union(df)
        superseding_parts = [
            part for part in parts[0 if include_seed else 1 :] if part.superseding_rows
        ]
        if not superseding_parts:
            return df
        newer_df, join_keys = (
            self._part_rows(table, superseding_parts).filter("_supersedes"),
            table.key,
        )
        # If the key determines the partition, join on it too so partition filters reach both sides.
        if table.layout.by in join_keys:
            newer_df, join_keys = prune(newer_df), (*join_keys, "_part")
        if (
            sum(part.superseding_rows for part in superseding_parts)
            <= _MAX_BROADCAST_KEYS
        ):
            newer_df = F.broadcast(newer_df)
        keys_match = " AND ".join(f"kept.{name} = newer.{name}" for name in join_keys)
        is_superseded = F.expr(f"{keys_match} AND kept._version < newer._version")
        return df.alias("kept").join(
            newer_df.alias("newer"), is_superseded, "left_anti"
        )

    def _seed_rows(self, table: Table) -> DataFrame:
        seed_cache = self.warehouse.seed_rows
        if table.name not in seed_cache:
            seed_df = table.unpack(
                table.seed.read(self.warehouse.spark, self.manifest.seed_dir)
            )
            lineage = "0L AS _version", "string(NULL) AS _stream"
            df = seed_df.selectExpr(
                *table.columns, *lineage, "false _supersedes", "false _cleared"
            )
            seed_cache[table.name] = df.withColumn("_part", table.layout.partition())
        return seed_cache[table.name]

    def _part_rows(self, table: Table, parts: list[TablePart]) -> DataFrame:
        spark = self.warehouse.spark
        root = self.warehouse.root
        columns = {**table.columns, **_METADATA_COLUMNS}
        if not parts:
            null_exprs = (
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in columns.items()
            )
            return spark.range(1).limit(0).selectExpr(*null_exprs)
        paths = [f"{root}/{part.folder}" for part in parts]
        base_path = f"{root}/tables/{table.name}"
        return spark.read.load(
            paths, "parquet", to_ddl_schema(columns), basePath=base_path
        ).drop("_load")


class Commit:
    """Staged writes for the next version. None are visible until `publish` is called."""

    def __init__(self, base: Snapshot, stream: str | None = None):
        self.base = base
        self.version = base.version + 1
        self._stream = stream
        self._manifest = deepcopy(base.manifest)
        self._manifest.version = self.version
        self.marks = self._manifest.marks

    def write(self, changes: Iterable[TableChange]) -> dict[str, int]:
        """Write changes concurrently, at most one per table, and return row counts by table."""
        changes = list(changes)
        counts = map_concurrently(
            self.base.warehouse.spark, self._write_change, changes
        )
        return {change.table.name: count for change, count in zip(changes, counts)}

    def so_far(self) -> Snapshot:
        """Return a snapshot that includes the staged writes."""
        return Snapshot(self.base.warehouse, self._manifest)

    def rewrite(self, table: Table) -> None:
        """Compact a table into one directory. Different tables can be rewritten concurrently."""
        # Put the key last so that even a single hot value can be spread across tasks.
        remaining_keys = (name for name in table.key if name not in table.layout.order)
        sort_keys = ["_part", *table.layout.sort_keys, *remaining_keys]
        sorted_df = (
            self.base._rows(table)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        folder = self._write_folder(table, sorted_df)
        self._manifest.parts[table.name] = [
            TablePart(folder, self.version, superseding_rows=0)
        ]
        if table.name not in self._manifest.compacted:
            self._manifest.compacted.append(table.name)

    def publish(self) -> Snapshot:
        warehouse = self.base.warehouse
        manifest_json = json.dumps(asdict(self._manifest))
        try:
            warehouse.versions.create_file(
                _version_file_name(self.version), manifest_json
            )
        except FileExistsError as exc:
            raise ConcurrentLoadError(f"{exc} was published by another job") from exc
        return Snapshot(warehouse, self._manifest)

    def _write_change(self, change: TableChange) -> int:
        table = change.table
        casts = (
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        )
        flags = f"{change.supersedes} AS _supersedes", f"{change.clears} AS _cleared"
        df = change.rows.selectExpr(*casts, *flags, f"{change.counted} AS _counted")
        if change.cleared is not None:
            deleted_keys = change.cleared.select(*table.key).dropna().distinct()
            tombstones = deleted_keys.selectExpr(
                "*", "true AS _supersedes", "true AS _cleared"
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        observation = Observation()
        df = _apply_layout(df, table.layout).observe(
            observation,
            F.expr("count_if(NOT _cleared) AS kept"),
            F.expr("count_if(_supersedes) AS superseding"),
            F.expr("count_if(_counted AND NOT _cleared) AS counted"),
        )
        # Add the version last to keep it out of the generated code, which the next batch reuses.
        stream_literal = repr(self._stream) if self._stream else "string(NULL)"
        lineage = f"{self.version}L AS _version", f"{stream_literal} AS _stream"
        folder = self._write_folder(
            table, df.selectExpr("* EXCEPT (_counted)", *lineage)
        )
        counts = observation.get
        parts = self._manifest.parts.setdefault(table.name, [])
        if change.is_whole_table:
            parts.clear()
        if any(counts.values()):
            parts.append(
                TablePart(folder, self.version, counts["superseding"], self._stream)
            )
        if table not in WAREHOUSE_TABLES:
            spec = {
                "columns": table.columns,
                "key": table.key,
                "layout": asdict(table.layout),
            }
            self._manifest.definitions[table.name] = spec
        return counts["counted"]

    def _write_folder(self, table: Table, rows: DataFrame) -> str:
        # Use a Hive-style partition name so Spark reads the directories of many loads as one table.
        folder = f"tables/{table.name}/_load={self.version:08d}-{uuid.uuid4().hex}"
        writer = (
            rows.write.partitionBy("_part")
            if table.layout.by
            else rows.drop("_part").write
        )
        writer.options(**NO_SUCCESS_MARKER_OPTIONS, **table.layout.write_options)
        writer.parquet(f"{self.base.warehouse.root}/{folder}")
        return folder


def _apply_layout(rows: DataFrame, layout: Layout) -> DataFrame:
    """Partition and sort by `layout`. Rebalancing limits small files and splits skewed partitions."""
    if layout.by:
        rows = rows.withColumn("_part", layout.partition()).hint("rebalance", "_part")
        return _sort_rows(rows, ["_part", *layout.sort_keys])
    return _sort_rows(rows, sort_keys) if (sort_keys := layout.sort_keys) else rows


def _sort_rows(rows: DataFrame, sort_keys: list[Column | str]) -> DataFrame:
    """Sort within partitions, precomputing expressions to avoid evaluating them per comparison."""
    names = [
        key if isinstance(key, str) else f"_key_{i}" for i, key in enumerate(sort_keys)
    ]
    temp_columns = {
        name: key for name, key in zip(names, sort_keys) if not isinstance(key, str)
    }
    return (
        rows.withColumns(temp_columns).sortWithinPartitions(*names).drop(*temp_columns)
    )


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"
