"""Definitions of the seven stored tables used by reports and of the warehouse tables.

The stored tables are the import and export format, with links, checkpoints and reactions
denormalized into their parent rows. The warehouse keeps these in separate tables because their
merge rules differ from those of their parents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.operators.merge import first_per_key
from oddsmill.sources import shapes
from oddsmill.sources.feeds import COMMENT_FEED, COUNTERS, FEEDS, Feed, to_ddl_schema
from oddsmill.sources.layouts import Layout


def columns(sql_type: str, names: str) -> dict[str, str]:
    """Map each whitespace-separated column name to `sql_type`."""
    return dict.fromkeys(names.split(), sql_type)


@dataclass(frozen=True)
class StoredTable:
    """A table stored as ``<name>.parquet`` in a data directory. Missing columns are read as null."""

    name: str
    columns: Mapping[str, str]

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(to_ddl_schema(self.columns)).parquet(
            self.path(data_dir)
        )


@dataclass(frozen=True)
class Table:
    """A warehouse table. Rows are replaced by `key`.

    The table is initialized by applying `unpack` to the stored table `seed`, or starts empty if it
    has no seed.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    seed: StoredTable | None = None
    unpack: Callable[[DataFrame], DataFrame] = lambda df: df
    layout: Layout = Layout()

    def completed(self, rows: DataFrame) -> DataFrame:
        """Add any table columns missing from `rows` as typed nulls."""
        missing_columns = {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name not in rows.columns
        }
        return rows.selectExpr(
            "*",
            *(
                f"CAST(NULL AS {sql_type}) {name}"
                for name, sql_type in missing_columns.items()
            ),
        )


_AUDIT_COLUMNS = columns("TIMESTAMP", "scraped_at created_in_db")
# Sequence number of the source feed line; null for rows seeded from the stored tables.
_LINEAGE_COLUMNS = columns("BIGINT", "seq")
# Identifies a comment's latest record. The seq is qualified by the version that first validated
# the record, because sequence numbers may restart with each load.
_RECORD_NO_COLUMNS = {"record_no": "STRUCT<load_no: BIGINT, seq: BIGINT>"}

_MARKET_COLUMNS = (
    shapes.MARKET.columns | {"clob_token_ids": "ARRAY<STRING>"} | _AUDIT_COLUMNS
)
_EVENT_COLUMNS = shapes.EVENT.columns | _AUDIT_COLUMNS
_CHECKPOINT_COLUMNS = columns("BIGINT", "last_offset total_fetched") | {
    "last_scraped_at": "TIMESTAMP"
}
_OUTCOME_COLUMNS = (
    {"outcome_id": "BIGINT"}
    | columns("STRING", "token_id market_id outcome_text")
    | {"prices_scraped_at": "TIMESTAMP", "prices_count": "INT"}
)
_PRICE_COLUMNS = {"outcome_id": "BIGINT", "ts": "TIMESTAMP", "price": "DOUBLE"}
_COMMENT_COLUMNS = (
    columns(
        "STRING", "comment_id event_id parent_comment_id user_address reply_address"
    )
    | columns("STRING", "parent_entity_type body")
    | columns("INT", "reaction_count report_count")
    | columns("TIMESTAMP", "created_at updated_at scraped_at")
)
_TRADE_COLUMNS = (
    columns("STRING", "transaction_hash proxy_wallet side asset condition_id")
    | columns("DOUBLE", "shares price")
    | {"ts": "TIMESTAMP", "outcome": "STRING", "outcome_index": "INT"}
    | columns("STRING", "title slug event_slug icon")
    | {"scraped_at": "TIMESTAMP"}
)

STORED_MARKETS = StoredTable(
    "stored_markets", _MARKET_COLUMNS | columns("ARRAY<STRING>", "event_ids tag_ids")
)
STORED_EVENTS = StoredTable("stored_events", _EVENT_COLUMNS | _CHECKPOINT_COLUMNS)
STORED_OUTCOMES = StoredTable("stored_outcomes", _OUTCOME_COLUMNS)
STORED_PRICES = StoredTable("stored_prices", _PRICE_COLUMNS)
STORED_PROFILES = StoredTable("stored_profiles", shapes.PROFILE.columns)
STORED_COMMENTS = StoredTable(
    "stored_comments",
    _COMMENT_COLUMNS
    | {"reactions": f"ARRAY<STRUCT<{to_ddl_schema(shapes.REACTION.columns)}>>"},
)
STORED_TRADES = StoredTable("stored_trades", _TRADE_COLUMNS)
STORED_TABLES = (
    STORED_MARKETS,
    STORED_EVENTS,
    STORED_OUTCOMES,
    STORED_PRICES,
    STORED_PROFILES,
    STORED_COMMENTS,
    STORED_TRADES,
)
# Optional tables in a data directory. A new warehouse imports them only if a job requests it.
PRIOR_POSITIONS = StoredTable(
    "prior_positions",
    {"position_id": "BIGINT"} | shapes.POSITION.columns | _AUDIT_COLUMNS,
)
PRIOR_TAGS = StoredTable("prior_tags", shapes.TAG.columns | _AUDIT_COLUMNS)


def explode_linked_ids(
    markets_df: DataFrame, id_column: str, *extra_columns: str
) -> DataFrame:
    """Return one row per stored market and distinct linked ``event_id`` or ``tag_id``."""
    distinct_ids = F.array_distinct(F.array_compact(f"{id_column}s"))
    return markets_df.select(
        "market_id", *extra_columns, F.explode(distinct_ids).alias(id_column)
    )


def _unpack_checkpoints(events: DataFrame) -> DataFrame:
    return events.dropna(how="all", subset=list(_CHECKPOINT_COLUMNS))


def _unpack_reactions(comments: DataFrame) -> DataFrame:
    exploded_df = comments.select(
        "comment_id", F.posexplode("reactions").alias("position", "reaction")
    )
    reactions_df = exploded_df.select("comment_id", "position", "reaction.*").dropna(
        subset="reaction_id"
    )
    return first_per_key(reactions_df, ["reaction_id"], ["comment_id", "position"])


def _with_null_lineage(rows: DataFrame) -> DataFrame:
    return rows.withColumn("seq", F.lit(None).cast("long"))


def _with_null_record_no(comments: DataFrame) -> DataFrame:
    return comments.withColumn(
        "record_no", F.lit(None).cast(_RECORD_NO_COLUMNS["record_no"])
    )


_SLUG_LOOKUP_LAYOUT = Layout(lookups=("slug",))

MARKETS = Table(
    "markets",
    _MARKET_COLUMNS,
    ("market_id",),
    STORED_MARKETS,
    layout=_SLUG_LOOKUP_LAYOUT,
)
EVENTS = Table(
    "events", _EVENT_COLUMNS, ("event_id",), STORED_EVENTS, layout=_SLUG_LOOKUP_LAYOUT
)
TAGS = Table("tags", PRIOR_TAGS.columns, ("tag_id",))
OUTCOMES = Table(
    "outcomes",
    _OUTCOME_COLUMNS,
    ("outcome_id",),
    STORED_OUTCOMES,
    layout=Layout(
        order=("market_id",), lookups=("outcome_id", "token_id", "market_id")
    ),
)
EVENT_LINKS = Table(
    "event_links",
    columns("STRING", "market_id event_id"),
    ("market_id", "event_id"),
    STORED_MARKETS,
    lambda markets_df: explode_linked_ids(markets_df, "event_id"),
)
TAG_LINKS = Table(
    "tag_links",
    columns("STRING", "market_id tag_id"),
    ("market_id", "tag_id"),
    STORED_MARKETS,
    lambda markets_df: explode_linked_ids(markets_df, "tag_id"),
)
COMMENTS = Table(
    "comments",
    _COMMENT_COLUMNS | _RECORD_NO_COLUMNS,
    ("comment_id",),
    STORED_COMMENTS,
    _with_null_record_no,
    Layout(
        "created_at",
        days=28,
        order=("created_at",),
        lookups=("parent_comment_id",),
        interleaved=("event_id", "user_address"),
    ),
)
PROFILES = Table("profiles", shapes.PROFILE.columns, ("address",), STORED_PROFILES)
REACTIONS = Table(
    "reactions",
    columns("STRING", "reaction_id comment_id reaction_type user_address"),
    ("reaction_id",),
    STORED_COMMENTS,
    _unpack_reactions,
)
CHECKPOINTS = Table(
    "checkpoints",
    {"event_id": "STRING"} | _CHECKPOINT_COLUMNS,
    ("event_id",),
    STORED_EVENTS,
    _unpack_checkpoints,
)
PRICES = Table(
    "prices",
    _PRICE_COLUMNS | _LINEAGE_COLUMNS,
    ("outcome_id", "ts"),
    STORED_PRICES,
    _with_null_lineage,
    Layout("ts", days=7, order=("outcome_id", "ts")),
)
# Fetch statistics for each outcome polled by the latest price load.
PRICE_FETCHES = Table(
    "price_fetches",
    columns("BIGINT", "outcome_id last_seq")
    | {"prices_count": "INT"}
    | columns("TIMESTAMP", "fetched_from fetched_until"),
    ("outcome_id",),
)
ERROR_BUDGETS = Table(
    "price_error_budgets",
    columns("BIGINT", "run_id tokens_polled tokens_failed")
    | {"budget_exceeded": "BOOLEAN"}
    | columns("BIGINT", "stop_seq lines_after_stop"),
    ("run_id",),
)
# Only imported positions have a ``position_id``.
POSITIONS = Table(
    "positions",
    _LINEAGE_COLUMNS | {"run_id": "BIGINT"} | PRIOR_POSITIONS.columns,
    ("proxy_wallet",),
    layout=Layout(order=("proxy_wallet",), lookups=("proxy_wallet", "condition_id")),
)
# The poll that produced each wallet's current positions, recorded even if it left no positions.
POSITION_POLLS = Table(
    "position_polls", {"proxy_wallet": "STRING", "run_id": "BIGINT"}, ("proxy_wallet",)
)
TRADES = Table(
    "trades",
    _TRADE_COLUMNS | _LINEAGE_COLUMNS,
    ("transaction_hash",),
    STORED_TRADES,
    _with_null_lineage,
    Layout(
        "ts",
        days=7,
        order=("ts",),
        lookups=("transaction_hash",),
        interleaved=("proxy_wallet", "condition_id"),
    ),
)

SNAPSHOT_METRICS = columns(
    "DOUBLE", "volume_num liquidity_num best_bid best_ask spread last_trade_price"
)
MARKET_SNAPSHOTS = Table(
    "market_snapshots",
    {"snapshot_at": "TIMESTAMP", "market_id": "STRING"} | SNAPSHOT_METRICS,
    ("snapshot_at", "market_id"),
)
OUTCOME_SNAPSHOTS = Table(
    "outcome_snapshots",
    {"snapshot_at": "TIMESTAMP", "market_id": "STRING", "outcome_index": "INT"}
    | {"outcome_text": "STRING", "token_id": "STRING", "price": "DOUBLE"},
    ("snapshot_at", "market_id", "outcome_index"),
)

RUN_LEDGER = Table(
    "run_ledger",
    {"run_id": "BIGINT", "run_type": "STRING", "status": "STRING"}
    | columns("TIMESTAMP", "start_time end_time")
    | dict.fromkeys(("duration_ms", *COUNTERS), "BIGINT")
    | {"errors": "STRING", "error_count": "BIGINT"},
    ("run_id",),
)


def quarantine_table(feed: Feed) -> Table:
    """Define a feed's quarantine table, which stores rejected lines in full for replay once fixed.

    ``is_error`` marks the lines that the run reports as errors.
    """
    rejection_columns = columns("STRING", "entity_id reason") | {"is_error": "BOOLEAN"}
    # Replies stay quarantined across loads, so a later line with the same seq must not replace them.
    extra_key_columns = (
        ("request_key", "page_offset", "pos") if feed is COMMENT_FEED else ()
    )
    return Table(
        f"quarantined_{feed.name}",
        {**feed.columns, **rejection_columns},
        ("seq", *extra_key_columns),
    )


WAREHOUSE_TABLES = (
    MARKETS,
    EVENTS,
    TAGS,
    OUTCOMES,
    EVENT_LINKS,
    TAG_LINKS,
    COMMENTS,
    PROFILES,
    REACTIONS,
    CHECKPOINTS,
    PRICES,
    PRICE_FETCHES,
    ERROR_BUDGETS,
    POSITIONS,
    POSITION_POLLS,
    TRADES,
    MARKET_SNAPSHOTS,
    OUTCOME_SNAPSHOTS,
    RUN_LEDGER,
    *map(quarantine_table, FEEDS),
)
