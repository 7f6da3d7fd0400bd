"""Copy-trading detection: wallets that repeat other wallets' trades shortly afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmill.operators.joins import skew_join
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.stored import TableReader

_TRADE_JOIN_KEY = ["asset", "side", "slot"]


def trade_followers(
    spark: SparkSession, data_dir: str, within_seconds: int = 120, min_assets: int = 3
) -> DataFrame:
    """Find wallets that repeat another wallet's trades shortly afterwards, with their mean lag.

    A trade follows every other wallet that traded the same asset and side strictly earlier, by at
    most `within_seconds`. Lag is measured from that wallet's latest matching trade. A
    follower-leader pair is returned if it matches on at least `min_assets` assets.
    ``followed_share`` is the fraction of all the follower's trades that follow the leader.
    """
    if within_seconds < 1:
        raise ValueError("within_seconds must be at least 1")
    valid_trades = TableReader(spark, data_dir).trades.filter(
        "side IN ('BUY', 'SELL') AND shares > 0"
    )
    trade_counts = materialize(
        valid_trades.groupBy(
            "proxy_wallet", "asset", "side", F.unix_millis("ts").alias("at")
        ).count()
    )
    # Filter out wallets with too few assets early, since they can be neither follower nor leader.
    wallets = materialize(
        trade_counts.groupBy("proxy_wallet")
        .agg(
            F.sum("count").alias("own_trades"),
            F.count_distinct("asset").alias("assets"),
        )
        .filter(F.col("assets") >= min_assets)
        .drop("assets")
    )
    candidate_trades = skew_join(trade_counts, wallets, ["proxy_wallet"], "left_semi")
    pairs = (
        _match_followers_to_leaders(candidate_trades, within_seconds * 1000)
        .groupBy("proxy_wallet", "leader")
        .agg(
            F.sum("count").alias("followed_trades"),
            F.count_distinct("asset").alias("assets"),
            F.expr("sum(count * lag_ms) / sum(count) / 1000").alias("mean_lag_seconds"),
        )
        .filter(F.col("assets") >= min_assets)
    )
    return skew_join(pairs, wallets, ["proxy_wallet"], "inner").selectExpr(
        "proxy_wallet AS follower",
        *pairs.columns[1:],
        "followed_trades / own_trades AS followed_share",
    )


def _match_followers_to_leaders(trade_counts: DataFrame, max_lag_ms: int) -> DataFrame:
    """Return each row of `trade_counts` once per ``leader`` it follows.

    This is a range join on time buckets of `max_lag_ms`, with each leader trade replicated to its
    own bucket and the next. A leader trade is valid only until that wallet's next trade of the
    same asset and side, so the matches need no deduplication. A window partition has at most one
    row per millisecond across two buckets.
    """
    bucket = F.floor(F.col("at") / max_lag_ms)
    leader_window = Window.partitionBy(*_TRADE_JOIN_KEY, "leader").orderBy("led_at")
    leader_trades = trade_counts.select(
        "asset",
        "side",
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
        F.col("proxy_wallet").alias("leader"),
        F.col("at").alias("led_at"),
    ).withColumn(
        "until",
        F.least(F.lead("led_at").over(leader_window), F.col("led_at") + max_lag_ms),
    )
    joined = skew_join(
        trade_counts.withColumn("slot", bucket), leader_trades, _TRADE_JOIN_KEY, "inner"
    )
    matches = joined.filter("led_at < at AND at <= until AND leader != proxy_wallet")
    return matches.withColumn("lag_ms", F.col("at") - F.col("led_at"))
