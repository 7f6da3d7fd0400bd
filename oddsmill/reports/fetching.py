"""Work queues, backlogs and watermarks for the fetchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.text import leading_integer, starts_with_integer
from oddsmill.operators.joins import skew_join
from oddsmill.operators.ordered import RunningAggregate, row_count, running
from oddsmill.plans.wallet_rules import get_known_wallets
from oddsmill.sources.stored import TableReader
from oddsmill.sources.trade_index import read_wallet_totals


def comment_work_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events to fetch comments for, with the numeric event ID and offset to request.

    ``expected`` is the number of comments past the checkpoint, based on the site's reported count.
    """
    events = TableReader(spark, data_dir).events.filter(
        starts_with_integer(F.col("event_id"))
    )
    resume_offset = F.coalesce("last_offset", F.lit(0))
    remaining = F.col("comment_count") - resume_offset
    return events.select(
        "event_id",
        leading_integer(F.col("event_id")).alias("event_number"),
        resume_offset.alias("resume_at"),
        F.when(remaining < 0, 0).otherwise(remaining).alias("expected"),
        "last_scraped_at",
    )


def price_work_queue(
    spark: SparkSession, data_dir: str, slice_size: int = 1000
) -> DataFrame:
    """Queue all outcomes for price fetching in slices, most recently scraped market first.

    ``resume_position`` is the rank among outcomes whose prices have never been fetched.
    """
    reader = TableReader(spark, data_dir)
    scrape_times = reader.markets.select("market_id", "scraped_at")
    outcomes = skew_join(
        reader.outcomes, scrape_times, ["market_id"], "inner"
    ).selectExpr(
        "outcome_id",
        "token_id",
        "market_id",
        "scraped_at",
        "prices_scraped_at IS NULL AS pending",
    )
    rank_aggs = {
        "place": row_count(),
        "pending_place": RunningAggregate(F.sum, F.col("pending").cast("long")),
    }
    return running(
        outcomes, [], [F.desc("scraped_at"), "outcome_id"], rank_aggs
    ).selectExpr(
        "outcome_id",
        "token_id",
        "market_id",
        "place AS queue_position",
        f"(place - 1) DIV {slice_size} AS slice_number",
        "IF(pending, pending_place, NULL) AS resume_position",
    )


def price_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes with completed and pending price fetches, by market category."""
    reader = TableReader(spark, data_dir)
    market_stats = reader.outcomes.groupBy("market_id").agg(
        F.count("*").alias("outcomes"),
        F.count("prices_scraped_at").alias("priced"),
        F.min("prices_scraped_at").alias("oldest"),
    )
    total, done = F.sum("outcomes"), F.sum("priced")
    return (
        market_stats.join(
            reader.markets.select("market_id", "category"), "market_id", "left"
        )
        .groupBy("category")
        .agg(
            total.alias("total"),
            (total - done).alias("pending"),
            done.alias("done"),
            (100 * done / total).alias("percent_done"),
            F.min("oldest").alias("oldest_scrape"),
        )
    )


def wallet_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each wallet to poll with its latest stored trade, the watermark for its next fetch."""
    reader = TableReader(spark, data_dir)
    return (
        get_known_wallets(reader.profiles)
        .join(read_wallet_totals(reader.snapshot), "proxy_wallet", "left")
        .selectExpr(
            "proxy_wallet",
            "coalesce(trades, 0) AS trades",
            "last.ts AS last_ts",
            "last.transaction_hash AS last_hash",
            "last.side AS last_side",
            "last.price AS last_price",
        )
    )
