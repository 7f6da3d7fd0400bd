"""Look up markets, events and tags by slug, and events by their flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.lookups.filters import (
    join_details,
    filter_by_values,
    union_named_reads,
    open_tables,
)
from oddsmill.lookups.reads import FilterQuery, BatchQuery, build_read_query
from oddsmill.operators.joins import skew_join, union_all
from oddsmill.plans.markets import MARKET_STAGE
from oddsmill.plans.runner import ensure_warehouse
from oddsmill.sources.tables import (
    EVENT_LINKS,
    EVENTS,
    MARKETS,
    PRIOR_TAGS,
    TAGS,
    TRADES,
)
from oddsmill.sources.warehouse import Snapshot

# Maps each entity kind that has a slug to its table and title column.
_ENTITY_KINDS = {
    "market": (MARKETS, "question"),
    "event": (EVENTS, "title"),
    "tag": (TAGS, "label"),
}


def resolve_slugs(tables: Snapshot, requests: DataFrame) -> DataFrame:
    """Return every matching ``entity_id`` and ``title`` for each distinct (``kind``, ``slug``).

    Slugs must match exactly. An unmatched request produces one row with nulls.
    """
    return skew_join(
        requests.select("kind", "slug").distinct(),
        _read_slugs(tables),
        ["kind", "slug"],
        "left",
    )


def read_slug(
    spark: SparkSession,
    data_dir: str,
    slug: str | None = None,
    kind: str | None = None,
    requests: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read markets, events and tags by slug, or run the 'slug' `requests`.

    `kind` restricts results to 'market', 'event' or 'tag'. A request without a slug matches
    nothing. A warehouse is read directly. For any other directory, the market feed is first loaded
    on top of its ``prior_tags``.
    """
    if kind is not None and (kind not in _ENTITY_KINDS or slug is None):
        raise ValueError(
            f"kind goes with a slug, and must be one of {', '.join(_ENTITY_KINDS)}"
        )
    query = build_read_query(
        spark, data_dir, "slug", requests, FilterQuery({"slug": slug, "kind": kind})
    )
    if isinstance(query, BatchQuery):
        query = BatchQuery(query.requests.dropna(subset="slug"), query.keys)
    warehouse_dir = ensure_warehouse(
        spark, data_dir, output_dir, MARKET_STAGE, [(TAGS, PRIOR_TAGS)]
    )
    entities = _read_slugs(open_tables(spark, warehouse_dir, MARKETS, EVENTS))
    return query.answer(entities.select("kind", "entity_id", "slug", "title"))


def lookup_slugs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tags: str = "politics,sports,Sports",
) -> DataFrame:
    """Resolve the market and event slugs referenced by trades, plus the comma-separated `tags`.

    If the directory contains a market feed, it is loaded first.
    """
    tables = open_tables(
        spark, ensure_warehouse(spark, data_dir, output_dir, MARKET_STAGE), TRADES
    )
    trade_slugs = tables.read(TRADES).selectExpr(
        "stack(2, 'market', slug, 'event', event_slug) (kind, slug)"
    )
    tag_slugs = spark.tvf.explode(F.lit(tags.split(","))).select(F.lit("tag"), "*")
    return resolve_slugs(tables, trade_slugs.union(tag_slugs))


def read_events(
    spark: SparkSession,
    data_dir: str,
    active: bool | None = None,
    featured: bool | None = None,
    closed: bool | None = None,
    event_id: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Read events by ID and any of their flags, or run the 'events' `requests`.

    Returns one row per event and market, with null market columns for events without markets.
    A null flag matches neither true nor false.
    """
    filters = {
        "event_id": event_id,
        "featured": featured,
        "closed": closed,
        "active": active,
    }
    tables = open_tables(spark, data_dir, EVENTS, EVENT_LINKS, MARKETS)
    events = build_read_query(
        spark, data_dir, "events", requests, FilterQuery(filters)
    ).answer(_read_events(tables))
    links = tables.read(EVENT_LINKS).select("event_id", "market_id")
    markets = join_details(links, tables.read(MARKETS).select("market_id", "question"))
    insert_at = events.columns.index("event_id") + 1
    output_cols = [
        *events.columns[:insert_at],
        "market_id",
        *events.columns[insert_at:],
        "question",
    ]
    return join_details(events, markets).select(*output_cols)


def find_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read open, featured and closed events, each with its sorted ``market_ids``."""
    tables = open_tables(spark, data_dir, EVENTS, EVENT_LINKS)
    events = _read_events(tables)
    results = union_named_reads(
        open=filter_by_values(events, active=True, closed=False),
        featured=filter_by_values(events, featured=True),
        closed=filter_by_values(events, closed=True),
    )
    market_ids = F.sort_array(F.collect_set("market_id")).alias("market_ids")
    enriched = join_details(
        results, tables.read(EVENT_LINKS).groupBy("event_id").agg(market_ids)
    )
    return enriched.withColumn("market_ids", F.coalesce("market_ids", F.array()))


def _read_events(tables: Snapshot) -> DataFrame:
    return tables.read(EVENTS).select(
        "event_id", "slug", "title", "active", "featured", "closed"
    )


def _read_slugs(tables: Snapshot) -> DataFrame:
    return union_all(
        tables.read(table).selectExpr(
            f"'{kind}' AS kind",
            "slug",
            f"{table.key[0]} AS entity_id",
            f"{title_col} AS title",
        )
        for kind, (table, title_col) in _ENTITY_KINDS.items()
    )
