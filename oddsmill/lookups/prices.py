"""Look up outcomes and their prices by outcome, token, market and time range."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import (
    DEFAULT_RUN_TIME,
    HOUR_MS,
    timestamp_literal,
    add_millis,
)
from oddsmill.lookups.filters import join_details, open_tables
from oddsmill.lookups.reads import FilterQuery, build_read_query
from oddsmill.operators.joins import prefilter_by_keys, skew_join
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.stored import ensure_table_layout
from oddsmill.sources.tables import MARKETS, OUTCOMES, PRICES
from oddsmill.sources.warehouse import Snapshot


def read_prices(
    spark: SparkSession,
    data_dir: str,
    outcome_id: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    token_id: str | None = None,
    market_id: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Read prices by any of outcome, token, market and time, or run the 'prices' `requests`.

    The time range excludes `end`. Each price includes its outcome's token, market and text, if any.
    """
    filters = {"outcome_id": outcome_id, "token_id": token_id, "market_id": market_id}
    tables = open_tables(spark, data_dir, PRICES, OUTCOMES)
    outcomes = tables.read(OUTCOMES).select(*filters, "outcome_text")
    query = build_read_query(
        spark, data_dir, "prices", requests, FilterQuery(filters, start, end)
    )
    query = query.resolved("outcome_id", outcomes)
    return join_details(
        query.answer(query.scan(tables, PRICES).drop("seq"), "ts"), outcomes
    )


def read_outcomes(
    spark: SparkSession,
    data_dir: str,
    outcome_id: int | None = None,
    token_id: str | None = None,
    market_id: str | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Read outcomes by any of ID, token and market, or run the 'outcomes' `requests`.

    Use this to resolve the tokens in feeds and trades. Each outcome includes its market's question
    and condition ID, if any.
    """
    filters = {"outcome_id": outcome_id, "token_id": token_id, "market_id": market_id}
    tables = open_tables(spark, data_dir, OUTCOMES, MARKETS)
    query = build_read_query(
        spark, data_dir, "outcomes", requests, FilterQuery(filters)
    )
    markets = tables.read(MARKETS).select("market_id", "question", "condition_id")
    return join_details(query.answer(tables.read(OUTCOMES)), markets)


def get_prices_in_ranges(tables: Snapshot, ranges: DataFrame) -> DataFrame:
    """Return the prices within each range (``outcome_id``, ``range_start``, ``range_end``).

    Range ends are exclusive, and the output includes the range columns. Prices for other outcomes
    or weeks are filtered out before the shuffle.
    """
    week_of = PRICES.layout.partition
    weeks = F.sequence(week_of("range_start"), week_of(add_millis("range_end", -1)))
    weekly_ranges = materialize(
        ranges.filter("range_start < range_end").withColumn("week", F.explode(weeks))
    )
    prices = tables.read_partitions(PRICES, weekly_ranges.select("week")).withColumn(
        "week", week_of()
    )
    join_keys = ["outcome_id", "week"]
    joined = skew_join(
        prefilter_by_keys(prices.drop("seq"), weekly_ranges, join_keys),
        weekly_ranges,
        join_keys,
        "inner",
    )
    return joined.filter("range_start <= ts AND ts < range_end").drop("week")


def outcome_price_ranges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hours: int = 168,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Read each outcome's prices in the `hours` before its market's close time (`as_of` if null)."""
    tables = open_tables(
        spark,
        ensure_table_layout(spark, data_dir, output_dir, PRICES),
        OUTCOMES,
        MARKETS,
    )
    outcomes = tables.read(OUTCOMES).select("outcome_id", "token_id", "market_id")
    end = F.coalesce("closed_time", timestamp_literal(as_of))
    ranges = skew_join(outcomes, tables.read(MARKETS), ["market_id"], "left").select(
        *outcomes.columns,
        add_millis(end, -hours * HOUR_MS).alias("range_start"),
        end.alias("range_end"),
    )
    return get_prices_in_ranges(tables, ranges).drop("range_start")
