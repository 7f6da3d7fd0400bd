"""Hourly trading volume per market, updated incrementally from the trade feed.

Deduplication state and hourly totals live in Spark's state store, so a batch never reads the
warehouse. Each batch writes the new totals for the hours it changes, which makes replays
idempotent.
"""

from __future__ import annotations

import dataclasses
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import (
    DEFAULT_RUN_TIME,
    HOUR_MS,
    bucket_start,
    from_epoch_seconds,
)
from oddsmill.ledger.progress import OBSERVED_COUNTERS
from oddsmill.plans.wallets import TRADE_STAGE
from oddsmill.runtime.scratch import materialize
from oddsmill.sources import shapes
from oddsmill.sources.layouts import Layout
from oddsmill.sources.payloads import parse_lines
from oddsmill.sources.tables import Table, columns
from oddsmill.sources.warehouse import TableChange, replace
from oddsmill.streaming.first_seen import first_seen_changes
from oddsmill.streaming.runner import FILES_PER_BATCH, Stream, BatchContext

HOURLY_VOLUME = Table(
    "hourly_volume",
    {"condition_id": "STRING", "hour_start": "TIMESTAMP", "trades": "BIGINT"}
    | columns("DOUBLE", "traded_value buy_value"),
    ("condition_id", "hour_start"),
    layout=Layout("hour_start", days=28),
)
# Records whose epoch time is outside the supported timestamp range.
UNDATED_TRADES = Table(
    "undated_trades",
    columns("BIGINT", "seq timestamp") | {"transaction_hash": "STRING"},
    ("seq",),
)


def hourly_totals(lines: DataFrame) -> DataFrame:
    """Aggregate trade lines into running totals. Each ``undated`` record forms its own group."""
    hour_ms = F.unix_millis(
        bucket_start(from_epoch_seconds(F.col("timestamp")), HOUR_MS)
    )
    trades = (
        parse_lines(lines, shapes.TRADE)
        .dropna(
            subset=["transaction_hash", "condition_id", "shares", "price", "timestamp"]
        )
        .withColumn("hour_ms", hour_ms)
        .selectExpr(
            "seq",
            "transaction_hash",
            "IF(hour_ms IS NULL, seq, NULL) AS undated_seq",
            "IF(hour_ms IS NULL, timestamp, NULL) AS timestamp",
            "condition_id",
            "hour_ms",
            "shares * price AS traded_value",
            "IF(side = 'BUY', shares * price, 0) AS buy_value",
        )
    )
    changes = first_seen_changes(trades, ["transaction_hash", "undated_seq"], "seq")
    trade_count = F.expr(
        "coalesce(sum(IF(hour_ms IS NULL, 0, sign)), 0) AS trades_scraped"
    )
    undated = "IF(hour_ms IS NULL, struct(undated_seq AS seq, timestamp, transaction_hash), NULL)"
    return (
        changes.observe(OBSERVED_COUNTERS, trade_count)
        .groupBy("condition_id", "hour_ms", F.expr(undated).alias("undated"))
        .agg(
            F.sum("sign").alias("trades"),
            *map(_signed_sum, ("traded_value", "buy_value")),
        )
        .withColumn("hour_start", F.timestamp_millis("hour_ms"))
    )


def _signed_sum(name: str) -> Column:
    """Sum signed amounts as decimals, since retracting a double leaves floating-point error.

    Amounts too large for the decimal type are summed separately, and that sum is ignored once all
    of them have been retracted.
    """
    fits_decimal = f"abs({name}) < 1e12"
    decimal_sum = f"sum(CAST(IF({fits_decimal}, sign * {name}, 0) AS DECIMAL(28, 16)))"
    overflow_sum = f"IF(sum(IF({fits_decimal}, 0, sign)) = 0, 0, sum(IF({fits_decimal}, 0, sign * {name})))"
    return F.expr(f"double({decimal_sum}) + {overflow_sum} AS {name}")


def _merge_hourly_volume(
    totals: DataFrame, _tables: BatchContext, _run_time: datetime
) -> list[TableChange]:
    # Every evaluation of the batch updates the state store, so evaluate it only once.
    updated_totals = materialize(totals)
    hourly = updated_totals.filter("undated IS NULL")
    return [
        replace(
            HOURLY_VOLUME,
            hourly.filter("trades > 0"),
            cleared=hourly.filter("trades = 0"),
        ),
        replace(
            UNDATED_TRADES,
            updated_totals.filter("undated IS NOT NULL").select("undated.*"),
        ),
    ]


VOLUME_STREAM = Stream(
    "hourly-totals",
    dataclasses.replace(TRADE_STAGE, progress="trades_scraped", needs=(), items=None),
    _merge_hourly_volume,
    counters={},
    prepare=hourly_totals,
)


def stream_hourly_volume(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    seed_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    log_dir: str | None = None,
) -> DataFrame:
    """Update the hourly trading volume of each market and return the full table.

    Polls overlap, so transactions are deduplicated by keeping the earliest record. If that record
    arrives late, the volume is reassigned to its hour. Late trades are never dropped. Records with
    out-of-range timestamps go to ``undated_trades``. The number of state partitions is fixed by
    ``spark.sql.shuffle.partitions`` when the stream first starts.
    """
    context = VOLUME_STREAM.run(
        spark,
        landing_dir,
        output_dir,
        seed_dir,
        DEFAULT_RUN_TIME,
        files_per_batch,
        log_dir,
    )
    return context.now.read(HOURLY_VOLUME)
