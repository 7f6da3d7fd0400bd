"""Data quality checks to run on landed feeds before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.text import parse_strict_json
from oddsmill.operators.constraints import (
    CLAIM_COLUMNS,
    UNIQUE_KEY_COLUMNS,
    build_claim,
    extract_claims,
)
from oddsmill.operators.joins import union_all
from oddsmill.operators.ordered import RunningAggregate, running
from oddsmill.plans import market_rules
from oddsmill.runtime.scratch import materialize
from oddsmill.sources import shapes
from oddsmill.sources.feeds import (
    COMMENT_FEED,
    MARKET_FEED,
    PRICE_FEED,
    TRADE_FEED,
    Feed,
    read_wallet_feeds,
    deduplicate_lines,
)
from oddsmill.sources.payloads import is_record, parse_lines
from oddsmill.sources.stored import TableReader

_POLL_KEY_COLUMNS = ["feed", "run_id", "request_key"]


def _read_feed_lines(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    return union_all(
        feed.read(spark, data_dir).withColumn("feed", F.lit(feed.name))
        for feed in feeds
    )


def audit_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every poll of a paginated feed landed in full and terminated normally.

    A poll is complete if no page is missing, no page but the last is short, and it ends on an
    'empty' or 'short' page rather than on a 'failed' one or a full one that leaves it 'open'.
    """
    lines = _read_feed_lines(spark, data_dir, MARKET_FEED, COMMENT_FEED, TRADE_FEED)
    pages = (
        lines.fillna({"request_key": ""})
        .groupBy(*_POLL_KEY_COLUMNS, "page_offset")
        .agg(
            F.count_distinct(F.when(is_record(), F.col("seq"))).alias("page_records"),
            F.max("page_limit").alias("page_limit"),
            F.bool_or(F.col("fetch_error").isNotNull()).alias("failed"),
        )
    )
    pages = materialize(pages)
    polls = pages.groupBy(*_POLL_KEY_COLUMNS).agg(
        F.count("*").alias("pages"),
        F.sum("page_records").alias("records"),
        F.min("page_offset").alias("first_offset"),
        F.max("page_limit").alias("poll_limit"),
        F.max_by("page_records", "page_offset").alias("last_records"),
        F.max_by("failed", "page_offset").alias("last_failed"),
    )

    # Pre-aggregate by offset step and page size: both have low cardinality, even in long polls.
    offset_agg = {"previous_offset": RunningAggregate(F.max, F.col("page_offset"))}
    page_counts = (
        running(
            pages, _POLL_KEY_COLUMNS, ["page_offset"], offset_agg, include_current=False
        )
        .groupBy(
            *_POLL_KEY_COLUMNS,
            "page_records",
            F.expr("page_offset - previous_offset").alias("step"),
        )
        .agg(F.count("*").alias("alike"))
    )
    poll_stats = (
        page_counts.join(polls, _POLL_KEY_COLUMNS)
        .groupBy(*polls.columns)
        .agg(
            F.expr("coalesce(sum(alike * ((step - 1) DIV poll_limit)), 0)").alias(
                "missing_pages"
            ),
            F.expr("sum(IF(page_records < poll_limit, alike, 0))").alias(
                "all_short_pages"
            ),
        )
    )
    ending_sql = """CASE
        WHEN last_failed THEN 'failed'
        WHEN last_records = 0 THEN 'empty'
        WHEN last_records < poll_limit THEN 'short'
        ELSE 'open'
    END"""
    return poll_stats.selectExpr(
        *_POLL_KEY_COLUMNS,
        "pages",
        "records",
        "first_offset",
        "missing_pages",
        "all_short_pages - IF(last_records < poll_limit, 1, 0) AS short_pages",
        f"{ending_sql} AS ending",
    ).withColumn(
        "is_complete",
        F.expr(
            "missing_pages = 0 AND short_pages = 0 AND ending IN ('empty', 'short')"
        ),
    )


def feed_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null, explicitly null and missing values per fetch run and top-level payload key.

    An explicit null overwrites stored data and a missing key lets it go stale, so both are worth
    detecting before a load. Keys outside the declared schema are counted too.
    """
    lines = _read_feed_lines(spark, data_dir, MARKET_FEED, COMMENT_FEED, PRICE_FEED)
    records = (
        union_all([lines, read_wallet_feeds(spark, data_dir)])
        .filter(is_record())
        .dropDuplicates(["feed", "seq"])
    )
    # Most records have the same keys, so aggregate by key layout before exploding the keys.
    payload_map = F.explode(
        F.array(parse_strict_json(F.col("payload"), "MAP<STRING, STRING>"))
    ).alias("sent")
    layout_counts = (
        records.select("feed", "run_id", payload_map)
        .filter("sent IS NOT NULL")
        .groupBy(
            "feed",
            "run_id",
            F.map_keys("sent").alias("keys"),
            F.transform(F.map_values("sent"), F.isnotnull).alias("has_value"),
        )
        .count()
    )
    # Append a null sentinel key so that the same pass also counts the records.
    exploded_key = F.posexplode(F.concat("keys", F.array(F.lit(None)))).alias(
        "position", "payload_key"
    )
    key_counts = materialize(
        layout_counts.select("*", exploded_key)
        .groupBy("feed", "run_id", "payload_key")
        .agg(
            F.sum("count").alias("sent"),
            F.expr("sum(IF(get(has_value, position), count, 0))").alias("with_value"),
        )
    )
    run_totals = key_counts.filter("payload_key IS NULL").selectExpr(
        "feed", "run_id", "sent AS records"
    )
    payload_keys = key_counts.select("feed", "payload_key").dropna().distinct()
    return (
        run_totals.join(payload_keys, "feed")
        .join(key_counts, ["feed", "run_id", "payload_key"], "left")
        .fillna(0, ["sent", "with_value"])
        .selectExpr(
            "feed",
            "run_id",
            "payload_key",
            "with_value",
            "sent - with_value AS explicit_null",
            "records - sent AS absent",
        )
    )


def unique_key_conflicts(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Find the slugs, wallets and tokens that must be unique but are claimed by several owners.

    Claims come from the stored tables and from every parseable record, including rejected ones.
    """
    tables = TableReader(spark, tables_dir or data_dir)
    stored_claims = union_all(
        [
            extract_claims(tables.markets, "market_slug", "slug", "market_id"),
            extract_claims(tables.events, "event_slug", "slug", "event_id"),
            extract_claims(
                tables.profiles, "profile_wallet", "proxy_wallet", "address"
            ),
            extract_claims(tables.outcomes, "token", "token_id", "market_id"),
        ]
    )
    markets = market_rules.checked_records(MARKET_FEED.read(spark, data_dir))
    token_claims = F.transform(
        "token_ids", lambda token: build_claim("token", token, F.col("market_id"))
    )
    market_claims = markets.select(
        F.inline(F.concat("slugs", F.coalesce(token_claims, F.array())))
    ).dropna()
    comments = parse_lines(
        deduplicate_lines(COMMENT_FEED.read(spark, data_dir)), shapes.COMMENT
    )
    author_claims = extract_claims(
        comments, "profile_wallet", "profile.proxy_wallet", "profile.address"
    )
    feed_claims = market_claims.union(author_claims)
    owners = (
        stored_claims.withColumn("is_stored", F.lit(True))
        .union(feed_claims.withColumn("is_stored", F.lit(False)))
        .groupBy(*CLAIM_COLUMNS)
        .agg(F.bool_or("is_stored").alias("is_stored"))
    )
    return (
        owners.groupBy(*UNIQUE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("owners"),
            F.count_if("is_stored").alias("stored_owners"),
            F.min("owner").alias("lowest_owner"),
            F.max("owner").alias("highest_owner"),
        )
        .filter("owners > 1")
    )
