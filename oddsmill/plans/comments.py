"""The comment load, and jobs that update its tables individually.

Directory arguments work as in `oddsmill.plans.markets`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.ledger.progress import PROGRESS_INTERVAL_SECONDS, screened
from oddsmill.plans.comment_rules import (
    QUARANTINE,
    CommentBatch,
    filter_from_checkpoints,
)
from oddsmill.plans.runner import (
    Counters,
    LoadResult,
    Stage,
    run_stage,
    update_tables,
    write_and_count,
)
from oddsmill.sources.feeds import COMMENT_FEED
from oddsmill.sources.tables import CHECKPOINTS, COMMENTS, EVENTS, PROFILES, REACTIONS
from oddsmill.sources.warehouse import TableChange, Commit, Snapshot


def _apply_comments(commit: Commit, lines: DataFrame, run_time: datetime) -> Counters:
    batch = CommentBatch(
        commit.base, filter_from_checkpoints(lines, commit.base), run_time
    )
    screened(batch.accepted)
    return write_and_count(commit, batch.parts(), batch.counters)


COMMENT_STAGE = Stage(
    "comments",
    COMMENT_FEED,
    _apply_comments,
    progress="comments_scraped",
    needs=[EVENTS],
)


def _update_comment_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    build_change: Callable[[CommentBatch], TableChange],
) -> LoadResult:
    def plan_changes(tables: Snapshot, lines: DataFrame) -> list[TableChange]:
        return [
            build_change(
                CommentBatch(
                    tables, filter_from_checkpoints(lines, tables), DEFAULT_RUN_TIME
                )
            )
        ]

    return update_tables(spark, COMMENT_FEED, plan_changes, input_dir, output_dir)


def load_comments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    note_seconds: float = PROGRESS_INTERVAL_SECONDS,
) -> DataFrame:
    """Incrementally load comments, authors and reactions from each event's checkpoint in one run.

    Checkpoints are committed atomically with the rows they cover. Returns all comments.
    """
    result = run_stage(
        spark, COMMENT_STAGE, input_dir, output_dir, run_time, note_seconds
    )
    return result.after.read(COMMENTS).drop("parent_entity_type", "record_no")


def comment_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate pending comment records and quarantine the rejected ones without loading the rest.

    Returns each rejected record with the first reason that applies: 'unreadable', 'bad_field',
    'bad_date', 'wallet_taken' (a new author with someone else's wallet) or 'orphan'.
    """
    rejected_df = _update_comment_tables(
        spark, input_dir, output_dir, CommentBatch.quarantine
    ).written(QUARANTINE)
    return rejected_df.selectExpr(
        "seq", "request_key AS event_id", "entity_id AS comment_id", "reason"
    )


def load_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert profiles for new authors of accepted comments, keeping each one's first occurrence."""
    result = _update_comment_tables(spark, input_dir, output_dir, CommentBatch.profiles)
    return result.appended(PROFILES).drop("profile_image")


def load_reactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the reactions nested in accepted comments (last write wins).

    A reaction with a blank id, type or user is dropped without rejecting its comment.
    """
    result = _update_comment_tables(
        spark, input_dir, output_dir, CommentBatch.reactions
    )
    existing_df = result.before.read(REACTIONS).select(
        "reaction_id", F.lit(False).alias("is_new")
    )
    reactions_df = result.after.read(REACTIONS)
    return reactions_df.join(existing_df, "reaction_id", "left").fillna(
        {"is_new": True}
    )


def advance_comment_checkpoints(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the comment load and return each event's previous and new checkpoint offsets.

    A checkpoint must never advance without its comments, so this always runs the entire load.
    ``fetched`` counts the pending records and ``total_fetched`` counts those that were accepted.
    """
    result = run_stage(spark, COMMENT_STAGE, input_dir, output_dir, run_time)
    start_offsets_df = result.before.read(CHECKPOINTS).selectExpr(
        "event_id", "last_offset AS resumed_at"
    )
    fetched_counts_df = (
        filter_from_checkpoints(COMMENT_FEED.read(spark, input_dir), result.before)
        .groupBy(F.col("request_key").alias("event_id"))
        .agg(F.count_distinct("seq").alias("fetched"))
    )
    return (
        result.after.read(EVENTS)
        .select("event_id")
        .join(start_offsets_df, "event_id", "left")
        .join(fetched_counts_df, "event_id", "left")
        .join(result.after.read(CHECKPOINTS), "event_id", "left")
        .fillna(0, ["resumed_at", "fetched"])
    )
