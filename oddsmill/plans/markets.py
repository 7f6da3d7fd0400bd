"""The market load, plus standalone jobs that update individual market tables.

Each job reads the market feed in `input_dir` and merges it into the warehouse in `output_dir`,
which is seeded from the stored tables in `input_dir`. Without `output_dir`, the job is a dry run
that writes to a scratch directory.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.ledger.progress import PROGRESS_INTERVAL_SECONDS, screened
from oddsmill.plans.market_rules import QUARANTINE, MarketBatch
from oddsmill.plans.runner import (
    Counters,
    LoadResult,
    Stage,
    run_stage,
    update_tables,
    write_and_count,
)
from oddsmill.sources import shapes
from oddsmill.sources.feeds import MARKET_FEED
from oddsmill.sources.tables import (
    EVENT_LINKS,
    EVENTS,
    MARKETS,
    OUTCOMES,
    TAG_LINKS,
    TAGS,
)
from oddsmill.sources.warehouse import TableChange, Commit, Snapshot

# Event columns whose values can become stale.
_MUTABLE_EVENT_COLUMNS = (
    "title",
    "category",
    "closed",
    "featured",
    "volume",
    "liquidity",
    "comment_count",
)


def _apply_markets(commit: Commit, lines: DataFrame, run_time: datetime) -> Counters:
    batch = MarketBatch(commit.base, lines, run_time)
    screened(batch.accepted)
    return write_and_count(commit, batch.parts(), batch.counters)


MARKET_STAGE = Stage("markets", MARKET_FEED, _apply_markets, progress="markets_scraped")


def _update_market_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    *change_builders: Callable[[MarketBatch], TableChange],
    run_time: datetime = DEFAULT_RUN_TIME,
) -> LoadResult:
    def build_changes(snapshot: Snapshot, lines: DataFrame) -> list[TableChange]:
        batch = MarketBatch(snapshot, lines, run_time)
        return [build_change(batch) for build_change in change_builders]

    return update_tables(spark, MARKET_FEED, build_changes, input_dir, output_dir)


def load_markets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    note_seconds: float = PROGRESS_INTERVAL_SECONDS,
) -> DataFrame:
    """Load the market feed into the market, event, tag, outcome and link tables in a single run.

    The tables and the quarantine are committed atomically. Returns the main columns of all markets.
    """
    result = run_stage(
        spark, MARKET_STAGE, input_dir, output_dir, run_time, note_seconds
    )
    return result.after.read(MARKETS).select(
        "market_id",
        "slug",
        "question",
        "category",
        "active",
        "closed",
        "volume_num",
        "best_bid",
        "outcomes",
        "clob_token_ids",
        "end_date",
        "closed_time",
        "scraped_at",
        "created_in_db",
    )


def market_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the market feed and quarantine invalid records without loading the feed.

    Returns each rejected record with the first reason that applies: 'unreadable', 'missing_id',
    'bad_date', 'bad_outcomes' (tokens without a list of outcomes) or 'slug_taken'.
    """
    rejects = _update_market_tables(
        spark, input_dir, output_dir, MarketBatch.quarantine
    ).written(QUARANTINE)
    records = rejects.filter("reason != 'failed_request'")
    return records.selectExpr("seq", "entity_id AS market_id", "reason")


def load_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert new events nested in market records; each event keeps its first-seen values."""
    result = _update_market_tables(
        spark, input_dir, output_dir, MarketBatch.events, run_time=run_time
    )
    return result.after.read(EVENTS).select(
        "event_id",
        "slug",
        "title",
        "category",
        "closed",
        "featured",
        "volume",
        "comment_count",
        "start_date",
        "end_date",
        "event_date",
        "created_at",
        "created_in_db",
    )


def refresh_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert events with their latest values, since the market load never updates existing events.

    Returns all events with their ``state``: 'new', 'changed' or 'same'.
    """
    result = _update_market_tables(
        spark, input_dir, output_dir, MarketBatch.refreshed_events, run_time=run_time
    )
    mutable_values = F.struct(*_MUTABLE_EVENT_COLUMNS)
    previous_events = result.before.read(EVENTS).select(
        "event_id", mutable_values.alias("earlier")
    )
    events = result.after.read(EVENTS)
    state = F.when(F.col("earlier").isNull(), "new").when(
        F.col("earlier") == mutable_values, "same"
    )
    return events.join(previous_events, "event_id", "left").select(
        "event_id", *_MUTABLE_EVENT_COLUMNS, state.otherwise("changed").alias("state")
    )


def load_tags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert new tags nested in market records; each tag keeps its first-seen values."""
    result = _update_market_tables(
        spark, input_dir, output_dir, MarketBatch.tags, run_time=run_time
    )
    return result.after.read(TAGS).select(*shapes.TAG.columns)


def load_outcomes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair each market's tokens with its outcome texts and upsert them into the outcome table.

    An outcome's id and text never change, but it is reassigned to the market that listed it last.
    """
    outcomes = _update_market_tables(
        spark, input_dir, output_dir, MarketBatch.outcomes
    ).after.read(OUTCOMES)
    return outcomes.select(
        "token_id",
        "outcome_id",
        "market_id",
        "outcome_text",
        "prices_scraped_at",
        "prices_count",
    )


def load_market_links(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new market-event and market-tag links; links no longer in the feed are retained."""
    result = _update_market_tables(
        spark, input_dir, output_dir, MarketBatch.event_links, MarketBatch.tag_links
    )
    event_links = result.appended(EVENT_LINKS).select(F.lit("event"), "*")
    tag_links = result.appended(TAG_LINKS).select(F.lit("tag"), "*")
    return event_links.union(tag_links).toDF("kind", "market_id", "linked_id", "is_new")
