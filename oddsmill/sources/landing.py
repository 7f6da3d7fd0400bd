"""Parse each feed's landing files into typed tables, with audit counts covering every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import utc_day
from oddsmill.operators.joins import union_all
from oddsmill.runtime.scratch import resolve_output_dir
from oddsmill.sources.feeds import FEEDS, Feed
from oddsmill.sources.payloads import parse_lines
from oddsmill.sources.warehouse import Warehouse, overwrite

# Maps each line_kind value to its count column in the report.
_LINE_KINDS = {
    "failed_request": "failed_requests",
    "empty_page": "empty_pages",
    "unreadable": "unreadable",
    "readable": "readable",
}


def parse_landed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate lines by ``seq`` and parse them, counting occurrences in ``times_landed``.

    The raw payload is retained only for unreadable lines.
    """
    envelope_aggs = (
        F.first(name).alias(name) for name in feed.columns if name != "seq"
    )
    deduplicated = lines.groupBy("seq").agg(
        *envelope_aggs, F.count("*").alias("times_landed")
    )
    unreadable_payload = F.when(F.col("line_kind") == "unreadable", F.col("payload"))
    return parse_lines(deduplicated, feed.shape).withColumn(
        "payload", unreadable_payload
    )


def read_landing_files(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landing files of all five feeds into typed tables and report line counts.

    Each feed overwrites the warehouse table ``typed_<feed>``, whose ``line_kind`` column
    distinguishes readable lines from quarantined, unreadable ones. Returns the counts per feed and
    landing date.
    """
    changes = {
        feed.name: overwrite(
            f"typed_{feed.name}",
            parse_landed_lines(feed.read(spark, landing_dir), feed),
        )
        for feed in FEEDS
    }
    snapshot = Warehouse(
        spark, resolve_output_dir(spark, output_dir), landing_dir
    ).snapshot()
    published_snapshot = snapshot.publish(changes.values())
    lines = union_all(
        published_snapshot.read(change.table).selectExpr(
            f"'{name}' feed", "landed_at", "line_kind", "times_landed"
        )
        for name, change in changes.items()
    )
    return lines.groupBy("feed", utc_day("landed_at").alias("landed_day")).agg(
        F.sum("times_landed").alias("line_count"),
        (F.sum("times_landed") - F.count("*")).alias("copies"),
        *(
            F.count_if(F.col("line_kind") == kind).alias(name)
            for kind, name in _LINE_KINDS.items()
        ),
    )
