"""Streaming updates to the price table from the price feed's landing directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.operators.merge import upsert_earliest
from oddsmill.plans.price_rules import POINT_ORDER, PriceBatch
from oddsmill.plans.prices import PRICE_STAGE
from oddsmill.sources.tables import OUTCOMES, PRICE_FETCHES, PRICES
from oddsmill.sources.warehouse import TableChange, replace
from oddsmill.streaming.runner import FILES_PER_BATCH, Stream, BatchContext


def _merge_prices(
    lines: DataFrame, tables: BatchContext, run_time: datetime
) -> list[TableChange]:
    batch = PriceBatch(tables.now, lines, tables.now.read(OUTCOMES), run_time)
    points = upsert_earliest(
        batch.possible_duplicates, batch.points, PRICES.key, POINT_ORDER
    )
    applied_fetches = tables.now.read_with_origin(PRICE_FETCHES).selectExpr(
        "outcome_id", "last_seq AS applied_seq", "_version AS applied_in"
    )
    fetches = batch.fetches.join(applied_fetches, "outcome_id", "left")
    outcome_change, fetch_change = batch.stamps(
        fetches.filter("applied_seq IS NULL OR applied_seq < last_seq")
    )
    return [
        replace(PRICES, points, only_where="displaces").counting("NOT displaces"),
        outcome_change.counting(
            f"applied_seq IS NULL OR applied_in <= {tables.run_began}"
        ),
        fetch_change,
        batch.quarantine(),
    ]


PRICE_STREAM = Stream(
    "prices",
    PRICE_STAGE,
    _merge_prices,
    {"tokens_processed": OUTCOMES, "points_stored": PRICES},
)


def stream_prices(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    seed_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = FILES_PER_BATCH,
    log_dir: str | None = None,
) -> DataFrame:
    """Ingest new price points, update their outcomes, and return all points the stream has added.

    Points are deduplicated against the table itself rather than within a watermark, so none is
    dropped for arriving late. The point with the lowest ``seq`` is kept, regardless of its batch.
    """
    tables = PRICE_STREAM.run(
        spark, landing_dir, output_dir, seed_dir, run_time, files_per_batch, log_dir
    )
    return tables.now.written_after(tables.start.version, PRICES).drop("seq")
