"""Streaming updates to the comment table from the comment feed's landing directory."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.operators.constraints import UNIQUE_KEY_COLUMNS, find_conflicting_claims
from oddsmill.operators.joins import matching
from oddsmill.operators.trees import mark_anchored
from oddsmill.plans import comment_rules as rules
from oddsmill.plans.comments import COMMENT_STAGE
from oddsmill.plans.runner import quarantine
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.feeds import COMMENT_FEED
from oddsmill.sources.tables import COMMENTS
from oddsmill.sources.warehouse import TableChange
from oddsmill.streaming.rescreening import FirstClaims, RowHistory, SharedTable
from oddsmill.streaming.runner import FILES_PER_BATCH, Stream, BatchContext
from oddsmill.streaming.waiting import WaitList


def _find_affected_comment_ids(
    prior_records: DataFrame, wallets: DataFrame, tables: BatchContext
) -> DataFrame:
    """Return the IDs of comments whose author claimed one of `wallets`, and their descendants."""
    conflicts = matching(
        rules.get_incoming_wallet_claims(prior_records, tables.now),
        wallets,
        UNIQUE_KEY_COLUMNS,
    )
    comment_ids = materialize(conflicts.select("comment_id"))
    edges = prior_records.selectExpr(
        "comment_id AS node", "parent_comment_id AS parent"
    ).dropna()
    return comment_ids.union(
        mark_anchored(edges, comment_ids).filter("anchored").select("node")
    )


def _merge_comments(
    lines: DataFrame, tables: BatchContext, run_time: datetime
) -> list[TableChange]:
    """Upsert the batch's comments and any pending replies that they unblock."""
    eligible_lines = rules.filter_from_checkpoints(
        lines, tables.now, checkpoints_of=tables.start
    )
    history = RowHistory(
        "streamed_comments", tables.now, rules.validate_records(eligible_lines)
    )
    comments = SharedTable(COMMENTS, tables)
    wallet_claims = FirstClaims(
        "streamed_wallets",
        tables.now,
        rules.get_incoming_wallet_claims(history.arrived, tables.now),
    )
    pending_replies = WaitList(tables.now, history.arrived)
    loaded_ids = tables.now.written_after(tables.last_batch, COMMENTS).select(
        "comment_id"
    )

    affected_ids = history.arrived.select("comment_id")
    prior_records = history.recent
    valid_parent_ids = tables.now.read(COMMENTS).select("comment_id")
    if needs_rebuild := wallet_claims.changed_hands is not None:
        recheck_ids = _find_affected_comment_ids(
            history.earlier, wallet_claims.changed_hands, tables
        )
        affected_ids = affected_ids.union(recheck_ids)
        affected_ids = affected_ids.union(
            pending_replies.below(affected_ids.union(loaded_ids)).select("comment_id")
        )
        prior_records = history.earlier
        valid_parent_ids = valid_parent_ids.join(recheck_ids, "comment_id", "left_anti")
        valid_parent_ids = valid_parent_ids.union(comments.base.select("comment_id"))
    records = materialize(
        history.new.unionByName(matching(prior_records, affected_ids, COMMENTS.key))
    )

    incoming_claims = rules.get_incoming_wallet_claims(records, tables.now)
    conflicts = find_conflicting_claims(
        incoming_claims,
        rules.get_stored_wallet_claims(tables.now),
        wallet_claims.rivals(),
    )
    rejected = rules.get_rejected_lines(records, conflicts, valid_parent_ids)
    if not needs_rebuild:
        records, rejected = pending_replies.woken(records, rejected, loaded_ids)
    apply_patches = partial(rules.patched_comments, run_time=run_time)
    accepted = records.join(rejected, "seq", "left_anti")
    return [
        *comments.merged(records, accepted, apply_patches, from_base=needs_rebuild),
        quarantine(tables.now, COMMENT_FEED, records, rejected),
        *pending_replies.changes(records, rejected),
        history.change(),
        wallet_claims.change(),
    ]


COMMENT_STREAM = Stream(
    "comments", COMMENT_STAGE, _merge_comments, {"comments_scraped": COMMENTS}
)


def stream_comments(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    seed_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = FILES_PER_BATCH,
    log_dir: str | None = None,
) -> DataFrame:
    """Merge new comment feed lines into the comment table using the batch load's rules.

    A reply is quarantined as an 'orphan' until its parent arrives. Lines are filtered by the
    checkpoints as of the stream's first start. Intervening writes by other loads are preserved.
    Profiles, reactions and checkpoints are updated by `scheduled_full_load`. Returns the main
    columns of all comments.
    """
    tables = COMMENT_STREAM.run(
        spark, landing_dir, output_dir, seed_dir, run_time, files_per_batch, log_dir
    )
    return tables.now.read(COMMENTS).select(
        "comment_id",
        "event_id",
        "parent_comment_id",
        "user_address",
        "body",
        "reaction_count",
        "updated_at",
    )
