"""Approximate aggregates using mergeable sketches, whose size is bounded for any trade count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmill.functions.times import utc_week
from oddsmill.reports.trades import trade_value
from oddsmill.sources.stored import TableReader

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct traders, per market and site-wide.

    Site-wide rows have ``scope`` 'all' and an empty ``condition_id``.
    """
    scopes = "stack(2, 'market', condition_id, 'all', '') AS (scope, condition_id)"
    weekly_sketches = (
        TableReader(spark, data_dir)
        # Hash the wallet first, because the HLL sketch ignores empty strings.
        .trades.select(F.expr(scopes), "ts", F.xxhash64("proxy_wallet").alias("trader"))
        .groupBy("scope", "condition_id", utc_week("ts").alias("week_start"))
        .agg(
            F.count("*").alias("trades"),
            F.hll_sketch_agg("trader", _REGISTER_BITS).alias("seen"),
        )
    )
    cumulative_window = Window.partitionBy("scope", "condition_id").orderBy(
        "week_start"
    )
    return weekly_sketches.withColumns(
        {
            "traders": F.hll_sketch_estimate("seen"),
            "traders_to_date": F.hll_sketch_estimate(
                F.hll_union_agg("seen").over(cumulative_window)
            ),
        }
    ).drop("seen")


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper quantiles of trade value in each market."""
    estimates = F.percentile_approx(
        trade_value(), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        TableReader(spark, data_dir)
        .trades.groupBy("condition_id")
        .agg(
            F.count("*").alias("trades"),
            F.max(trade_value()).alias("max_value"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
