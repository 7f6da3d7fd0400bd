"""Look up comments by event, author, parent and time, and their checkpoints by event and age."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import (
    DEFAULT_RUN_TIME,
    HOUR_MS,
    timestamp_literal,
    millis_between,
)
from oddsmill.lookups.filters import (
    WEEK_END,
    WEEK_START,
    get_most_frequent_value,
    join_details,
    union_named_reads,
    open_tables,
)
from oddsmill.lookups.reads import FilterQuery, build_read_query
from oddsmill.sources.stored import ensure_table_layout
from oddsmill.sources.tables import CHECKPOINTS, COMMENTS, PROFILES


def read_comments(
    spark: SparkSession,
    data_dir: str,
    event_id: str | None = None,
    entity_type: str | None = None,
    author: str | None = None,
    parent_id: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Read comments by any of event, author, parent and time, or run the 'comments' `requests`.

    Filtering by parent returns only direct replies. The time range excludes `end`, and comments
    with a null timestamp never match a range.
    """
    filters = {
        "parent_comment_id": parent_id,
        "user_address": author,
        "event_id": event_id,
        "parent_entity_type": entity_type,
    }
    tables = open_tables(spark, data_dir, COMMENTS)
    query = build_read_query(
        spark, data_dir, "comments", requests, FilterQuery(filters, start, end)
    )
    key_cols = (
        "comment_id",
        "event_id",
        "parent_entity_type",
        "user_address",
        "parent_comment_id",
    )
    comments = query.scan(tables, COMMENTS).select(
        *key_cols, "body", "reaction_count", "created_at"
    )
    return query.answer(comments, "created_at")


def read_checkpoints(
    spark: SparkSession,
    data_dir: str,
    event_id: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    requests: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Read comment checkpoints by event and last load time, or run the 'checkpoints' `requests`.

    Passing only `end` returns the events whose comments have not been fetched since then.
    ``age_hours`` is the number of whole hours from the last load to `as_of`. Events with a null
    offset have no checkpoint and are excluded.
    """
    tables = open_tables(spark, data_dir, CHECKPOINTS)
    query = build_read_query(
        spark,
        data_dir,
        "checkpoints",
        requests,
        FilterQuery({"event_id": event_id}, start, end),
    )
    checkpoints = tables.read(CHECKPOINTS).dropna(subset="last_offset")
    age_hours = F.floor(
        millis_between("last_scraped_at", timestamp_literal(as_of)) / HOUR_MS
    )
    return query.answer(checkpoints, "last_scraped_at").withColumn(
        "age_hours", age_hours
    )


def find_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = WEEK_START,
    end: datetime = WEEK_END,
) -> DataFrame:
    """Read comments for the most commented event, the most active author and a time range."""
    warehouse_dir = ensure_table_layout(spark, data_dir, output_dir, COMMENTS)
    tables = open_tables(spark, warehouse_dir, PROFILES)
    comments = tables.read(COMMENTS)
    results = union_named_reads(
        event=read_comments(
            spark, warehouse_dir, event_id=get_most_frequent_value(comments, "event_id")
        ),
        author=read_comments(
            spark,
            warehouse_dir,
            author=get_most_frequent_value(comments, "user_address"),
        ),
        time=read_comments(spark, warehouse_dir, start=start, end=end),
    )
    authors = tables.read(PROFILES).selectExpr("address AS user_address", "user_name")
    output_cols = (
        "comment_id",
        "event_id",
        *authors.columns,
        "parent_comment_id",
        "body",
        "created_at",
    )
    return join_details(results, authors).select("read_by", *output_cols)
