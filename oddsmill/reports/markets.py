"""Reports on markets and their tags."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmill.functions.text import finite_number, json_list
from oddsmill.functions.times import (
    DAY_MS,
    DEFAULT_RUN_TIME,
    HOUR_MS,
    timestamp_literal,
    millis_between,
    add_millis,
)
from oddsmill.functions.urls import remove_query_parameter
from oddsmill.operators.merge import last_per_key
from oddsmill.operators.ordered import row_count, running
from oddsmill.plans.market_rules import MarketBatch, apply_market_patches
from oddsmill.sources import shapes
from oddsmill.sources.feeds import MARKET_FEED, deduplicate_lines
from oddsmill.sources.payloads import parse_lines
from oddsmill.sources.stored import TableReader
from oddsmill.sources.tables import MARKETS, TAG_LINKS, TAGS


def count_open_markets() -> Column:
    """Return an aggregate expression counting markets where ``closed`` is false, ignoring nulls."""
    return F.count_if(~F.col("closed"))


def market_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market count and volume by category and state. Nulls form their own groups."""
    markets = TableReader(spark, data_dir).markets
    return markets.groupBy("category", "active", "closed").agg(
        F.count("*").alias("markets"),
        F.sum("volume_num").alias("market_volume"),
        F.max("scraped_at").alias("last_scraped_at"),
    )


def stale_open_markets(
    spark: SparkSession,
    data_dir: str,
    older_than_days: float = 7,
    active: bool = True,
    closed: bool = False,
    category: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """List markets in the given state (open by default) not refreshed within `older_than_days`.

    ``overdue`` flags markets past their end date, and ``category_rank`` ranks the stalest first.
    """
    now = timestamp_literal(as_of)
    markets = TableReader(spark, data_dir).markets.filter(
        (F.col("active") == active)
        & (F.col("closed") == closed)
        & (F.col("scraped_at") < add_millis(now, -int(older_than_days * DAY_MS)))
    )
    if category is not None:
        markets = markets.filter(F.col("category") == category)
    stale = markets.select(
        "market_id",
        "slug",
        "category",
        "scraped_at",
        F.floor(millis_between("scraped_at", now) / HOUR_MS).alias("age_hours"),
        F.coalesce(F.col("end_date") < now, F.lit(False)).alias("overdue"),
    )
    return running(
        stale, ["category"], ["scraped_at", "market_id"], {"category_rank": row_count()}
    )


def strip_url_parameter(
    spark: SparkSession, data_dir: str, name: str = "schema"
) -> DataFrame:
    """Return each market's resolution source URL with the query parameter `name` removed."""
    cleaned = remove_query_parameter(F.col("resolution_source"), name)
    return TableReader(spark, data_dir).markets.select(
        "market_id", cleaned.alias("cleaned_url")
    )


def tag_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market count, volume and liquidity per tag after a market load.

    A warehouse is read as is. For a directory with a market feed, the load is simulated first. A
    market with multiple tags counts in full toward each.
    """
    snapshot = TableReader(spark, data_dir).snapshot
    markets = snapshot.read(MARKETS).select(
        "market_id", "closed", "volume_num", "liquidity_num"
    )
    links = snapshot.read(TAG_LINKS)
    labels = snapshot.read(TAGS).select("tag_id", "label")
    if not snapshot.version:
        batch = MarketBatch(
            snapshot, MARKET_FEED.read(spark, data_dir), DEFAULT_RUN_TIME
        )
        markets = apply_market_patches(markets, batch.accepted, DEFAULT_RUN_TIME)
        links = links.union(batch.tag_links().rows)
        labels = labels.union(batch.tags().rows.select(*labels.columns))
    totals = (
        links.join(markets, "market_id")
        .groupBy("tag_id")
        .agg(
            F.count("*").alias("markets"),
            count_open_markets().alias("open_markets"),
            F.sum("volume_num").alias("market_volume"),
            F.sum("liquidity_num").alias("market_liquidity"),
        )
    )
    return labels.join(totals, "tag_id", "right")


def snapshot_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build outcome price snapshots from market fetches, with the change since the previous one.

    Uses the last record per market in each fetch run, even if a load would reject that record.
    """
    records = parse_lines(
        deduplicate_lines(MARKET_FEED.read(spark, data_dir)), shapes.MARKET
    )
    quotes = records.filter("market_id IS NOT NULL").select(
        "market_id",
        "run_id",
        "seq",
        F.col("landed_at").alias("snapshot_at"),
        "outcome_prices",
    )
    exploded_prices = F.posexplode(json_list(F.col("outcome_prices"))).alias(
        "outcome_index", "price"
    )
    prices = (
        last_per_key(quotes, ["market_id", "run_id"], ["seq"])
        .select("market_id", "run_id", "snapshot_at", exploded_prices)
        .withColumn("price", finite_number(F.col("price")))
        .filter("price IS NOT NULL")
    )
    # Each window partition has at most one row per fetch run.
    run_window = Window.partitionBy("market_id", "outcome_index").orderBy("run_id")
    prev_price = F.lag("price").over(run_window).alias("previous_price")
    moves = prices.select(
        "market_id", "run_id", "outcome_index", "snapshot_at", "price", prev_price
    )
    return moves.withColumn("price_change", F.col("price") - F.col("previous_price"))
