"""Timestamped snapshots of the current prices in the market table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.text import finite_number, json_list
from oddsmill.functions.times import DEFAULT_RUN_TIME, timestamp_literal
from oddsmill.plans.runner import Counters, Stage, run_load
from oddsmill.sources.tables import (
    MARKET_SNAPSHOTS,
    MARKETS,
    OUTCOME_SNAPSHOTS,
    SNAPSHOT_METRICS,
)
from oddsmill.sources.warehouse import Commit, append


def get_current_outcome_prices(markets: DataFrame) -> DataFrame:
    """Return one row per market and outcome, with the token and price at the same array index."""
    parsed = markets.withColumn("prices", json_list(F.col("outcome_prices")))
    outcome = F.posexplode(json_list(F.col("outcomes"))).alias(
        "outcome_index", "outcome_text"
    )
    return parsed.select("market_id", "clob_token_ids", "prices", outcome).select(
        "market_id",
        "outcome_index",
        F.coalesce("outcome_text", F.lit("")).alias("outcome_text"),
        F.get("clob_token_ids", "outcome_index").alias("token_id"),
        finite_number(F.get("prices", "outcome_index")).alias("price"),
    )


def _write_snapshots(commit: Commit, _lines: None, snapshot_at: datetime) -> Counters:
    snapshot_ts = timestamp_literal(snapshot_at)
    existing = commit.base.read(MARKET_SNAPSHOTS).filter(
        F.col("snapshot_at") == snapshot_ts
    )
    markets = commit.base.read(MARKETS).join(
        existing.select("market_id"), "market_id", "left_anti"
    )
    outcomes = get_current_outcome_prices(markets)
    row_counts = commit.write(
        [
            append(MARKET_SNAPSHOTS, markets.withColumn("snapshot_at", snapshot_ts)),
            append(OUTCOME_SNAPSHOTS, outcomes.withColumn("snapshot_at", snapshot_ts)),
        ]
    )
    return {"snapshots_taken": row_counts[MARKET_SNAPSHOTS.name]}


SNAPSHOT_STAGE = Stage(
    "prices", None, _write_snapshots, progress="snapshots_taken", needs=[MARKETS]
)


def capture_price_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Snapshot every market's metrics and outcome prices in a single run.

    Earlier snapshots are retained, and each market is captured at most once per snapshot time.
    Returns this snapshot's outcomes with their markets' metrics.
    """
    result = run_load(
        spark, "prices", [SNAPSHOT_STAGE], input_dir, output_dir, snapshot_at
    )
    is_current_snapshot = F.col("snapshot_at") == timestamp_literal(snapshot_at)
    outcomes = result.after.read(OUTCOME_SNAPSHOTS).filter(is_current_snapshot)
    markets = (
        result.after.read(MARKET_SNAPSHOTS)
        .filter(is_current_snapshot)
        .drop("snapshot_at")
    )
    return outcomes.join(markets, "market_id").select(
        "market_id",
        "outcome_index",
        "snapshot_at",
        "outcome_text",
        "token_id",
        "price",
        *SNAPSHOT_METRICS,
    )
