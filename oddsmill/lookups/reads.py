"""Lookup queries, defined by a single set of filters or by a table of requests."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import timestamp_literal
from oddsmill.lookups.filters import filter_by_values
from oddsmill.operators.joins import matching, union_all
from oddsmill.operators.requests import match_requests
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.feeds import to_ddl_schema
from oddsmill.sources.tables import StoredTable, Table, columns
from oddsmill.sources.warehouse import Snapshot

# One row per request. ``target`` is the lookup type, and the other columns are its filters.
READ_REQUESTS = StoredTable(
    "read_requests",
    {"request_id": "BIGINT", "target": "STRING", "outcome_id": "BIGINT"}
    | columns(
        "STRING",
        "token_id market_id transaction_hash proxy_wallet condition_id event_id",
    )
    | columns("STRING", "parent_entity_type user_address parent_comment_id kind slug")
    | columns("BOOLEAN", "active featured closed")
    | columns("TIMESTAMP", "from_ts to_ts"),
)

# Maximum number of resolved IDs to push down as an IN filter. Larger sets use a join.
_MAX_IN_LIST_IDS = 1000


@dataclass(frozen=True)
class FilterQuery:
    """A single query with equality filters `wanted` (None matches any) over [`start`, `end`)."""

    wanted: Mapping[str, object]
    start: datetime | None = None
    end: datetime | None = None
    among: DataFrame | None = None

    def scan(self, tables: Snapshot, table: Table) -> DataFrame:
        """Read the partitions of a time-partitioned table that overlap the query's range."""
        return tables.read_between(table, self.start, self.end)

    def answer(self, df: DataFrame, time_col: str | None = None) -> DataFrame:
        df = filter_by_values(df, **self.wanted)
        if self.start is not None:
            df = df.filter(F.col(time_col) >= timestamp_literal(self.start))
        if self.end is not None:
            df = df.filter(F.col(time_col) < timestamp_literal(self.end))
        if self.among is None:
            return df
        ids = [value for (value,) in self.among.take(_MAX_IN_LIST_IDS + 1)]
        if len(ids) > _MAX_IN_LIST_IDS:
            return matching(df, self.among, self.among.columns)
        return df.filter(F.col(self.among.columns[0]).isin(ids))

    def resolved(self, key: str, lookup_df: DataFrame) -> FilterQuery:
        """Rewrite the query to use only `key`, resolving other filter columns via `lookup_df`."""
        if all(value is None for name, value in self.wanted.items() if name != key):
            return self
        return replace(
            self,
            wanted={},
            among=filter_by_values(lookup_df, **self.wanted).select(key),
        )


@dataclass(frozen=True)
class BatchQuery:
    """A batch of requests on `keys` (most selective first). Results include a ``request_id``."""

    requests: DataFrame
    keys: tuple[str, ...]

    def scan(self, tables: Snapshot, table: Table) -> DataFrame:
        """Read the partitions that overlap any requested range. Spark prunes the rest at runtime."""
        partition = table.layout.partition
        end_ts = F.coalesce("to_ts", timestamp_literal(datetime.max))
        ranges = self.requests.select(partition("from_ts"), partition(end_ts))
        distinct_ranges = (
            ranges.toDF("first", "last").filter("first <= last").distinct()
        )
        required_partitions = distinct_ranges.selectExpr(
            "explode(sequence(first, last))"
        )
        return tables.read_partitions(table, required_partitions)

    def answer(self, df: DataFrame, time_col: str | None = None) -> DataFrame:
        return match_requests(self.requests, df, self.keys, time_col)

    def resolved(self, key: str, lookup_df: DataFrame) -> BatchQuery:
        """Rewrite the batch to use only `key`, expanding each request into one per matching key."""
        is_direct = F.expr(
            " AND ".join(f"{name} IS NULL" for name in self.keys if name != key)
        )
        request_cols = ["request_id", "from_ts", "to_ts"]
        indirect = self.requests.filter(~is_direct).withColumn(
            "request_id", F.struct(*request_cols)
        )
        matched = match_requests(indirect, lookup_df.select(*self.keys), self.keys)
        direct = self.requests.filter(is_direct).select(*request_cols, key)
        return BatchQuery(
            materialize(union_all([direct, matched.select("request_id.*", key)])),
            (key,),
        )


def build_read_query(
    spark: SparkSession,
    data_dir: str,
    target: str,
    requests_path: str | None,
    query: FilterQuery,
) -> FilterQuery | BatchQuery:
    """Return `query` if it has any filter set, otherwise a batch of the requests for `target`.

    `requests_path` points to a Parquet table, by default ``read_requests.parquet`` in `data_dir`.
    """
    if any(
        value is not None for value in (*query.wanted.values(), query.start, query.end)
    ):
        if requests_path:
            raise ValueError("give either filters or a table of requests")
        return query
    reader = spark.read.schema(to_ddl_schema(READ_REQUESTS.columns))
    requests_df = reader.parquet(requests_path or READ_REQUESTS.path(data_dir))
    return BatchQuery(
        requests_df.filter(F.col("target") == target), tuple(query.wanted)
    )
