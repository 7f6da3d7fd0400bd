"""Reports on events, which are groups of markets that share a comment section."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import utc_day
from oddsmill.operators.joins import skew_join
from oddsmill.operators.trees import connected_components
from oddsmill.reports.markets import count_open_markets
from oddsmill.runtime.scratch import materialize, resolve_output_dir
from oddsmill.sources.stored import TableReader
from oddsmill.sources.tables import Table, explode_linked_ids
from oddsmill.sources.warehouse import Warehouse, replace

EVENT_TAGS = Table(
    "event_tags",
    {"event_id": "STRING", "tag_id": "STRING", "markets": "BIGINT"},
    ("event_id",),
)


def get_event_conditions(markets: DataFrame) -> DataFrame:
    """Return distinct (``condition_id``, ``event_id``) pairs for joining trades to events."""
    links = explode_linked_ids(markets, "event_id", "condition_id")
    return links.select("condition_id", "event_id").dropna().distinct()


def event_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link each stored event to the tags of its markets, and publish the links as ``event_tags``.

    The feed has no event-level tags. ``markets`` counts the event's markets that have the tag.
    """
    reader = TableReader(spark, data_dir)
    pairs = explode_linked_ids(
        explode_linked_ids(reader.markets, "event_id", "tag_ids"), "tag_id", "event_id"
    )
    links = pairs.groupBy("event_id", "tag_id").agg(F.count("*").alias("markets"))
    valid_links = links.join(reader.events, "event_id", "left_semi")
    snapshot = Warehouse(
        spark, resolve_output_dir(spark, output_dir), seed_dir=data_dir
    ).snapshot()
    return snapshot.publish([replace(EVENT_TAGS, valid_links)]).read(EVENT_TAGS)


def event_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its market statistics, comment statistics and comment checkpoint."""
    reader = TableReader(spark, data_dir)
    volume = F.col("volume_num")
    volume_desc_key = F.when(volume.isNotNull(), F.struct(-volume, "market_id"))
    market_stats = (
        explode_linked_ids(reader.markets, "event_id", "closed", "volume_num")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("markets"),
            count_open_markets().alias("open_markets"),
            F.sum(volume).alias("market_volume"),
            F.min(volume_desc_key)["market_id"].alias("top_market_id"),
        )
    )
    comment_stats = reader.comments.groupBy("event_id").agg(
        F.count("*").alias("comments"),
        F.count_distinct("user_address").alias("commenters"),
        F.max("created_at").alias("last_comment_at"),
    )
    return (
        reader.events.select("event_id", "title", "last_offset")
        .join(market_stats, "event_id", "left")
        .join(comment_stats, "event_id", "left")
        .fillna(0, ["markets", "open_markets", "comments", "commenters"])
    )


def event_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment and trade activity per event and UTC day."""
    reader = TableReader(spark, data_dir)
    event_day_keys = ["event_id", "activity_day"]
    comment_stats = (
        reader.comments.filter("created_at IS NOT NULL")
        .groupBy("event_id", utc_day("created_at").alias("activity_day"))
        .agg(
            F.count("*").alias("comments"),
            F.count_distinct("user_address").alias("commenters"),
        )
    )
    trader_totals = reader.trades.groupBy(
        "condition_id", utc_day("ts").alias("activity_day"), "proxy_wallet"
    ).agg(
        F.count("*").alias("trades"),
        F.expr("sum(shares * price)").alias("traded_value"),
    )
    trade_stats = (
        skew_join(
            trader_totals,
            get_event_conditions(reader.markets),
            ["condition_id"],
            "inner",
        )
        .groupBy(*event_day_keys)
        .agg(
            F.sum("trades").alias("trades"),
            F.count_distinct("proxy_wallet").alias("traders"),
            F.sum("traded_value").alias("traded_value"),
        )
    )
    activity = comment_stats.join(trade_stats, event_day_keys, "full").fillna(0)
    return activity.join(reader.events, "event_id", "left_semi")


def linked_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events that share markets into connected components to avoid double-counting volume.

    ``group_id`` is the minimum event ID in the group.
    """
    reader = TableReader(spark, data_dir)
    events = reader.events.select("event_id")
    market_events = explode_linked_ids(reader.markets, "event_id", "volume_num")
    links = skew_join(market_events, events, ["event_id"], "left_semi")
    # Linking a market's events to their minimum ID gives the same components as linking all pairs.
    markets = materialize(
        links.groupBy("market_id").agg(
            F.min("event_id").alias("lead_event"),
            F.max("volume_num").alias("volume_num"),
        )
    )
    edges = links.join(markets.select("market_id", "lead_event"), "market_id")
    components = connected_components(edges.select("event_id", "lead_event"))
    members = events.join(
        components.toDF("event_id", "component"), "event_id", "left"
    ).selectExpr("event_id", "coalesce(component, event_id) AS group_id")

    lead_event_totals = markets.groupBy(F.col("lead_event").alias("event_id")).agg(
        F.count("*").alias("markets"), F.sum("volume_num").alias("volume")
    )
    groups = (
        members.join(lead_event_totals, "event_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_events"),
            F.coalesce(F.sum("markets"), F.lit(0)).alias("group_markets"),
            F.sum("volume").alias("group_volume"),
        )
    )
    return skew_join(members, groups, ["group_id"], "inner").select(
        "event_id", *groups.columns
    )
