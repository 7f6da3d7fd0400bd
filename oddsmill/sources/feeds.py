"""The five feeds and the run log, read from Parquet tables or JSON Lines landing directories.

The collector writes one line per record, empty page or failed request. Each payload is wrapped in
an envelope of source metadata. ``seq`` is the fetch order, which defines "first" and "last"
throughout the library; lines with the same ``seq`` are duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.runtime.files import HadoopPath
from oddsmill.sources import shapes
from oddsmill.sources.payloads import PayloadSchema

# A malformed envelope indicates a corrupt landing file and must fail the job. A malformed payload
# is just a string inside a valid envelope, and is quarantined.
_LANDING_OPTIONS = {"mode": "FAILFAST", "recursiveFileLookup": "true"}


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class Source:
    """A dataset stored in a data directory as ``<table>.parquet`` or JSON files under ``<name>``."""

    name: str
    table: str
    columns: Mapping[str, str]

    @property
    def _file_names(self) -> tuple[str, str]:
        return f"{self.table}.parquet", self.name

    def is_in(self, spark: SparkSession, data_dir: str) -> bool:
        return any(
            HadoopPath(spark, f"{data_dir}/{name}").exists()
            for name in self._file_names
        )

    def locate(self, spark: SparkSession, data_dir: str) -> HadoopPath:
        for name in self._file_names:
            location = HadoopPath(spark, f"{data_dir}/{name}")
            if location.exists():
                return location
        raise FileNotFoundError(
            f"{data_dir} holds neither {' nor '.join(self._file_names)}"
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        path = self.locate(spark, data_dir).path
        if path.endswith(".parquet"):
            return self._read_table(spark, path)
        return (
            spark.read.schema(to_ddl_schema(self.columns))
            .options(**_LANDING_OPTIONS)
            .json(path)
        )

    def read_stream(
        self, spark: SparkSession, landing_dir: str, files_per_batch: int | None
    ) -> DataFrame:
        reader = spark.readStream.schema(to_ddl_schema(self.columns)).options(
            **_LANDING_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.json(f"{landing_dir}/{self.name}")

    def land(self, lines: DataFrame, landing_dir: str) -> None:
        """Append lines to this source's landing directory, one JSON Lines file per partition."""
        lines.select(*self.columns).write.mode("append").json(
            f"{landing_dir}/{self.name}"
        )

    def _read_table(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(to_ddl_schema(self.columns)).parquet(path)


@dataclass(frozen=True)
class Feed(Source):
    """A source whose lines carry JSON payloads with a common schema."""

    shape: PayloadSchema


@dataclass(frozen=True)
class WalletFeed(Feed):
    """A position or trade feed. Both share a Parquet table with a ``feed`` discriminator column."""

    def _read_table(self, spark: SparkSession, path: str) -> DataFrame:
        return (
            _read_wallet_table(spark, path)
            .filter(F.col("feed") == self.name)
            .drop("feed")
        )


_ORDER_COLUMNS = {"seq": "BIGINT", "run_id": "BIGINT"}
_REQUEST_COLUMNS = {"request_key": "STRING"}
_PAGE_COLUMNS = {"page_offset": "BIGINT", "page_limit": "INT", "pos": "INT"}
_RESPONSE_COLUMNS = {
    "landed_at": "TIMESTAMP",
    "fetch_error": "STRING",
    "payload": "STRING",
}
_ENVELOPE_COLUMNS = (
    _ORDER_COLUMNS | _REQUEST_COLUMNS | _PAGE_COLUMNS | _RESPONSE_COLUMNS
)

MARKET_FEED = Feed(
    "markets",
    "market_feed",
    _ORDER_COLUMNS | _PAGE_COLUMNS | _RESPONSE_COLUMNS,
    shapes.MARKET,
)
COMMENT_FEED = Feed("comments", "comment_feed", _ENVELOPE_COLUMNS, shapes.COMMENT)
PRICE_FEED = Feed(
    "prices",
    "price_feed",
    _ORDER_COLUMNS | _REQUEST_COLUMNS | _RESPONSE_COLUMNS,
    shapes.PRICE_HISTORY,
)
POSITION_FEED = WalletFeed(
    "positions", "wallet_feed", _ENVELOPE_COLUMNS, shapes.POSITION
)
TRADE_FEED = WalletFeed("trades", "wallet_feed", _ENVELOPE_COLUMNS, shapes.TRADE)
FEEDS = (MARKET_FEED, COMMENT_FEED, PRICE_FEED, POSITION_FEED, TRADE_FEED)

# Counters recorded for each run.
COUNTERS = (
    "markets_scraped",
    "outcomes_scraped",
    "comments_scraped",
    "snapshots_taken",
    "tokens_processed",
    "points_stored",
    "positions_scraped",
    "trades_scraped",
    "users_processed",
)

RUN_LOG = Source(
    "run_log",
    "run_log",
    {
        "entry_id": "BIGINT",
        "run_id": "BIGINT",
        "logged_at": "TIMESTAMP",
        "kind": "STRING",
        "run_type": "STRING",
        "status": "STRING",
        "stage": "STRING",
        "items_done": "BIGINT",
        "items_total": "BIGINT",
        "message": "STRING",
        "counters": f"STRUCT<{to_ddl_schema(dict.fromkeys(COUNTERS, 'BIGINT'))}>",
    },
)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by ``seq``. Partial aggregation collapses duplicates before the shuffle."""
    return lines.dropDuplicates(["seq"])


def repartition_by_seq(lines: DataFrame) -> DataFrame:
    """Repartition lines by ``seq`` across all cores, for payloads that are CPU-heavy for their size.

    Adaptive query execution sizes partitions by bytes and would coalesce a small batch into a
    single task. Tasks take equally long, so the partition count is rounded up to a multiple of the
    core count to keep all cores busy in every wave.
    """
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    num_waves = max(math.ceil(lines.rdd.getNumPartitions() / num_cores), 1)
    return lines.repartition(num_waves * num_cores, "seq")


def read_wallet_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all wallet feed lines with their ``feed`` column, including unrecognized feed values."""
    path = TRADE_FEED.locate(spark, data_dir).path
    if path.endswith(".parquet"):
        return _read_wallet_table(spark, path)
    positions, trades = (
        feed.read(spark, data_dir).withColumn("feed", F.lit(feed.name))
        for feed in (POSITION_FEED, TRADE_FEED)
    )
    return positions.unionByName(trades)


def _read_wallet_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        to_ddl_schema(_ENVELOPE_COLUMNS | {"feed": "STRING"})
    ).parquet(path)
