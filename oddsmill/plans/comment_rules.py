"""Incremental filtering, validation and merge rules for comment records.

Each event has a checkpoint, the offset up to which its comments have been read. Comments and
reactions are upserted (last write wins); author profiles are insert-only.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.functions.text import empty_to_null, is_non_empty, starts_with_integer
from oddsmill.functions.times import epoch_ms, timestamp_literal
from oddsmill.operators.constraints import (
    any_null,
    extract_claims,
    first_rejection_reason,
    find_conflicting_claims,
    is_null_or_not_in,
)
from oddsmill.operators.joins import (
    matching,
    prefilter_by_keys,
    skew_join,
    disable_broadcast,
)
from oddsmill.operators.merge import insert_if_absent, last_per_key, patch_rows
from oddsmill.operators.trees import mark_anchored
from oddsmill.plans.runner import quarantine, build_quarantine_rows
from oddsmill.runtime.scratch import materialize
from oddsmill.sources import shapes
from oddsmill.sources.feeds import COMMENT_FEED, deduplicate_lines
from oddsmill.sources.payloads import is_record, parse_lines
from oddsmill.sources.tables import (
    CHECKPOINTS,
    COMMENTS,
    EVENTS,
    PROFILES,
    REACTIONS,
    quarantine_table,
)
from oddsmill.sources.warehouse import TableChange, Snapshot, append, replace

QUARANTINE = quarantine_table(COMMENT_FEED)

_WALLET_CLAIM_SPEC = ("profile_wallet", "proxy_wallet", "address")


def filter_from_checkpoints(
    lines: DataFrame, tables: Snapshot, checkpoints_of: Snapshot | None = None
) -> DataFrame:
    """Return the records of existing events at or after each event's checkpoint.

    The source identifies events by number, so an event whose id has no integer prefix has no comments.
    ``record_no`` orders records across loads, by the version that validates them and then by ``seq``.
    """
    checkpoints_df = (checkpoints_of or tables).read(CHECKPOINTS)
    events_df = (
        tables.read(EVENTS)
        .select("event_id")
        .filter(starts_with_integer(F.col("event_id")))
    )
    offsets_df = events_df.join(checkpoints_df, "event_id", "left").selectExpr(
        "event_id AS request_key", "coalesce(last_offset, 0) AS resume_at"
    )
    # Materialize so Spark knows the size when planning the join; otherwise it shuffles all payloads.
    offsets_df = materialize(offsets_df)
    matched_df = skew_join(
        lines.filter(is_record()), offsets_df, ["request_key"], "inner"
    )
    record_no_expr = f"struct({tables.version + 1}L AS load_no, seq) AS record_no"
    return matched_df.filter("page_offset + pos >= resume_at").selectExpr(
        *lines.columns, record_no_expr
    )


def validate_records(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse lines, adding a ``reason`` where row-level validation fails."""
    records_df = parse_lines(deduplicate_lines(lines), shapes.COMMENT).withColumns(
        {
            "event_id": F.col("request_key"),
            # The profile address identifies the author; the comment's own address may differ.
            "user_address": F.col("profile.address"),
            "parent_comment_id": empty_to_null(F.col("parent_comment_id")),
            # Only reply_address can be cleared by an explicit null.
            "null_columns": F.array_intersect("null_columns", F.lit(["reply_address"])),
        }
    )
    return records_df.withColumn(
        "reason",
        first_rejection_reason(
            unreadable=F.col("line_kind") == "unreadable",
            bad_field=any_null(["comment_id", "body", "user_address"])
            | is_null_or_not_in(F.col("parent_entity_type"), ["Event"]),
            bad_date=F.col("bad_date"),
        ),
    )


def get_incoming_wallet_claims(records_df: DataFrame, tables: Snapshot) -> DataFrame:
    """Return wallet claims from valid records, skipping existing profiles as they are never updated."""
    authors_df = records_df.filter("reason IS NULL").select(
        "profile.*", "seq", "comment_id"
    )
    existing_df = disable_broadcast(tables.read(PROFILES).select("address"))
    new_authors_df = skew_join(authors_df, existing_df, ["address"], "left_anti")
    return extract_claims(
        new_authors_df, *_WALLET_CLAIM_SPEC, "seq", "0 AS position", "comment_id"
    )


def get_stored_wallet_claims(tables: Snapshot) -> DataFrame:
    return extract_claims(tables.read(PROFILES), *_WALLET_CLAIM_SPEC)


def get_rejected_lines(
    records_df: DataFrame, wallet_conflicts_df: DataFrame, existing_ids_df: DataFrame
) -> DataFrame:
    """Build quarantine rows for invalid records, wallet conflicts and orphaned replies.

    A reply is an orphan unless a chain of parents, through otherwise accepted records, leads to
    an id in `existing_ids_df` or to a top-level comment.
    """
    conflict_reasons_df = wallet_conflicts_df.selectExpr(
        "seq", "'wallet_taken' AS conflict"
    )
    validated_df = records_df.join(conflict_reasons_df, "seq", "left").withColumn(
        "reason", F.coalesce("reason", "conflict")
    )
    # A rejected record neither needs a parent nor can be one.
    edges_df = validated_df.selectExpr(
        "seq",
        "comment_id",
        "reason",
        "IF(reason IS NULL, comment_id, NULL) AS node",
        "IF(reason IS NULL, parent_comment_id, NULL) AS parent",
    )
    parent_ids_df = records_df.selectExpr("parent_comment_id AS comment_id")
    anchors_df = matching(existing_ids_df, parent_ids_df, COMMENTS.key)
    rejected_df = mark_anchored(edges_df, anchors_df).filter(
        "reason IS NOT NULL OR NOT anchored"
    )
    # Rejected comments are common and affect no other data, so they do not count as run errors.
    return build_quarantine_rows(
        rejected_df.fillna({"reason": "orphan"}), "comment_id", is_error=False
    )


def patched_comments(
    stored: DataFrame, accepted: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert `accepted` records into a subset of `stored` comments. Null dates default to `run_time`."""
    timestamp_cols = shapes.COMMENT.columns_of_type("TIMESTAMP")
    return patch_rows(
        stored,
        accepted.withColumns(
            {
                name: F.coalesce(name, timestamp_literal(run_time))
                for name in timestamp_cols
            }
        ),
        "comment_id",
        ["seq"],
        defaults={
            "reaction_count": "0",
            "report_count": "0",
            "scraped_at": f"timestamp_millis({epoch_ms(run_time)})",
        },
    )


class CommentBatch:
    """Validates pending comment lines against `tables` and builds the change for each table."""

    def __init__(self, tables: Snapshot, lines: DataFrame, run_time: datetime):
        self._tables = tables
        self._lines = lines
        self._run_time = run_time
        self.due = materialize(validate_records(lines).drop("payload"))
        conflicts_df = find_conflicting_claims(
            get_incoming_wallet_claims(self.due, tables),
            get_stored_wallet_claims(tables),
        )
        existing_ids_df = tables.read(COMMENTS).select("comment_id")
        self.rejects = materialize(
            get_rejected_lines(self.due, conflicts_df, existing_ids_df)
        )
        self.accepted = self.due.join(self.rejects.select("seq"), "seq", "left_anti")

    def changes(self) -> list[TableChange]:
        return [build_change() for build_change in self.parts()]

    def parts(self) -> list[Callable[[], TableChange]]:
        """Return the callables that build each table's change."""
        return [
            self.comments,
            self.profiles,
            self.reactions,
            self.checkpoints,
            self.quarantine,
        ]

    def comments(self) -> TableChange:
        candidates_df = prefilter_by_keys(
            self._tables.read(COMMENTS), self.due, COMMENTS.key
        )
        existing_df = matching(candidates_df, self.accepted, COMMENTS.key)
        return replace(
            COMMENTS, patched_comments(existing_df, self.accepted, self._run_time)
        )

    def profiles(self) -> TableChange:
        authors_df = self.accepted.select("seq", "profile.*")
        existing_df = disable_broadcast(self._tables.read(PROFILES))
        new_df = insert_if_absent(existing_df, authors_df, PROFILES.key, ["seq"])
        return append(PROFILES, new_df.fillna(False))

    def reactions(self) -> TableChange:
        exploded_reactions = F.posexplode("reactions").alias("position", "reaction")
        incoming_df = self.accepted.select("seq", "comment_id", exploded_reactions)
        incoming_df = incoming_df.select("seq", "position", "comment_id", "reaction.*")
        for name in shapes.REACTION.columns:
            incoming_df = incoming_df.filter(is_non_empty(F.col(name)))
        return replace(
            REACTIONS, last_per_key(incoming_df, REACTIONS.key, ["seq", "position"])
        )

    def checkpoints(self) -> TableChange:
        """Advance checkpoints past all pending records, so a rejected one does not block its event."""
        validated_df = self.due.drop("reason").join(self.rejects, "seq", "left")
        checkpoints_df = validated_df.groupBy("event_id").agg(
            (F.max(F.col("page_offset") + F.col("pos")) + 1).alias("last_offset"),
            F.count_if(F.col("reason").isNull()).alias("total_fetched"),
        )
        return replace(
            CHECKPOINTS,
            checkpoints_df.withColumn(
                "last_scraped_at", timestamp_literal(self._run_time)
            ),
        )

    def quarantine(self) -> TableChange:
        return quarantine(self._tables, COMMENT_FEED, self._lines, self.rejects)

    def counters(self) -> dict[str, int]:
        return {"comments_scraped": self.accepted.count()}
