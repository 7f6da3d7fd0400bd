"""Retry quarantined replies whose parent comments may have arrived in later loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.operators.joins import skew_join, union_all
from oddsmill.operators.ordered import row_count, running
from oddsmill.plans.comment_rules import QUARANTINE, CommentBatch
from oddsmill.plans.runner import Counters, Stage, run_load
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.feeds import COMMENT_FEED
from oddsmill.sources.tables import COMMENTS, Table, columns
from oddsmill.sources.warehouse import Commit, Snapshot, append

# The result of each retry attempt for each record.
RETRIES = Table(
    "comment_retries",
    {"load_no": "INT", "seq": "BIGINT"}
    | columns("STRING", "comment_id event_id result"),
    ("load_no", "seq"),
)


def _read_orphans(snapshot: Snapshot) -> DataFrame:
    """Read orphaned replies from batch loads, flagging those ``superseded`` by a later record."""
    quarantined = snapshot.read_with_origin(QUARANTINE).filter(
        "reason = 'orphan' AND _stream IS NULL"
    )
    orphans = quarantined.selectExpr(
        *QUARANTINE.columns, "struct(_version AS load_no, seq) record_no"
    )
    existing = snapshot.read(COMMENTS).selectExpr(
        "comment_id AS entity_id", "record_no AS accepted"
    )
    return skew_join(orphans, existing, ["entity_id"], "left").selectExpr(
        *orphans.columns, "coalesce(accepted > record_no, false) AS superseded"
    )


def _retry_orphans(commit: Commit, _lines: None, run_time: datetime) -> Counters:
    orphans = materialize(_read_orphans(commit.base))
    # A batch identifies and orders records by seq alone, so renumber them across loads.
    pending = running(
        orphans.filter("NOT superseded"), [], ["record_no"], {"turn": row_count()}
    )
    lines = pending.withColumn("seq", F.col("turn")).select(
        *COMMENT_FEED.columns, "record_no"
    )
    batch = CommentBatch(commit.base, lines, run_time)
    retried = pending.join(
        batch.rejects.selectExpr("seq AS turn", "reason AS result"), "turn", "left"
    )
    superseded = orphans.filter("superseded").withColumn("result", F.lit("superseded"))
    results = materialize(union_all([retried.fillna({"result": "loaded"}), superseded]))

    resolved = results.filter("result != 'orphan'").withColumn(
        "reason", F.col("result")
    )
    report = results.selectExpr(
        "record_no.*", "entity_id comment_id", "request_key event_id", "result"
    )
    commit.write(
        [
            batch.comments(),
            batch.profiles(),
            batch.reactions(),
            append(QUARANTINE, resolved.filter("result != 'loaded'"), cleared=resolved),
            append(RETRIES, report),
        ]
    )
    return batch.counters()


RETRY_STAGE = Stage(
    "comments", None, _retry_orphans, "comments_scraped", [COMMENTS], variant="retry"
)


def retry_orphan_comments(
    spark: SparkSession, output_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load quarantined replies whose parent comments have since arrived, in a single run.

    Checkpoints have advanced past these records, so a regular load would not read them again. This
    job leaves the checkpoints unchanged. Returns each retried record with its current comment, if
    any, and its ``result``: 'loaded', 'superseded' by a later record of the comment, or the
    rejection reason. Only 'orphan' records remain eligible for the next retry. Streaming loads
    retry their own orphans.
    """
    result = run_load(
        spark, "comments", [RETRY_STAGE], output_dir, output_dir, run_time
    )
    comment_columns = ["parent_comment_id", "user_address", "body", "scraped_at"]
    comments = result.after.read(COMMENTS).select("comment_id", *comment_columns)
    retried = skew_join(result.written(RETRIES), comments, ["comment_id"], "left")
    return retried.select(*RETRIES.columns, *comment_columns)
