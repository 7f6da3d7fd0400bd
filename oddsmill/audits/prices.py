"""Audits for outages and restated prices, which a price load would silently ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.operators.joins import skew_join
from oddsmill.plans.price_rules import (
    ERROR_BUDGET,
    checked_responses,
    error_budgets,
    stored_near,
    valid_points,
)
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.feeds import PRICE_FEED
from oddsmill.sources.stored import TableReader
from oddsmill.sources.tables import PRICES


def price_error_budget(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    budget: int = ERROR_BUDGET,
) -> DataFrame:
    """Report for each price fetch run whether more than `budget` tokens failed, and at which line.

    ``lines_after_stop`` counts the requests a fetcher would have saved by stopping at that line.
    """
    outcomes = TableReader(spark, tables_dir or data_dir).outcomes
    responses = checked_responses(PRICE_FEED.read(spark, data_dir), outcomes)
    results = materialize(responses.select("run_id", "seq", "outcome_id", "reason"))
    return error_budgets(results, budget)


def restated_prices(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Find stored prices for which the feed now reports a different value.

    ``fed_price`` is the latest differing value; the counts show how consistent the feed is.
    """
    tables = TableReader(spark, tables_dir or data_dir)
    tables.snapshot.require([PRICES])
    responses = checked_responses(PRICE_FEED.read(spark, data_dir), tables.outcomes)
    feed_prices = materialize(valid_points(responses))
    stored_prices = stored_near(tables.snapshot, feed_prices).selectExpr(
        *PRICES.key, "price AS stored_price"
    )
    is_restated = F.col("price") != F.col("stored_price")
    return (
        skew_join(feed_prices, stored_prices, ["outcome_id", "ts"], "inner")
        .groupBy("outcome_id", "ts", "stored_price")
        .agg(
            F.max_by("price", F.when(is_restated, F.struct("seq", "position"))).alias(
                "fed_price"
            ),
            F.count_if(is_restated).alias("differing"),
            F.count_if(~is_restated).alias("agreeing"),
        )
        .filter("differing > 0")
    )
