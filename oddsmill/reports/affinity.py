"""Affinity reports: market and wallet similarity, and tag co-occurrence."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.operators.similarity import find_similar_sets
from oddsmill.sources.stored import TableReader


def co_traded_markets(
    spark: SparkSession, data_dir: str, min_traders: int = 5, min_jaccard: float = 0.1
) -> DataFrame:
    """Find all market pairs with shared wallets >= `min_traders` and Jaccard index >= `min_jaccard`."""
    market_traders = TableReader(spark, data_dir).trades.select(
        "condition_id", "proxy_wallet"
    )
    return find_similar_sets(market_traders, min_jaccard, min_shared=min_traders).toDF(
        "condition_a",
        "condition_b",
        "traders_a",
        "traders_b",
        "shared_traders",
        "jaccard",
    )


def similar_wallets(
    spark: SparkSession, data_dir: str, min_markets: int = 5, min_jaccard: float = 0.5
) -> DataFrame:
    """Find all pairs of wallets that trade nearly the same markets, such as copy traders."""
    wallet_markets = TableReader(spark, data_dir).trades.select(
        "proxy_wallet", "condition_id"
    )
    return find_similar_sets(
        wallet_markets, min_jaccard, min_size=min_markets
    ).selectExpr(
        "id_a AS wallet_a", "id_b AS wallet_b", "shared AS shared_markets", "jaccard"
    )


def frequent_tag_sets(
    spark: SparkSession, data_dir: str, min_support: float = 0.002, min_markets: int = 2
) -> DataFrame:
    """Find all frequent itemsets of two or more tags that meet `min_support` and `min_markets`."""
    tags = F.array_distinct(F.array_compact("tag_ids")).alias("tags")
    baskets = TableReader(spark, data_dir).markets.select(tags)
    market_count = max(baskets.count(), 1)
    min_count = max(
        min_markets, math.ceil(Fraction(min_support).limit_denominator() * market_count)
    )
    # FPGrowth rounds up when converting minSupport to a count; subtracting 0.5 keeps it exact.
    fp_growth = FPGrowth(
        itemsCol="tags", minSupport=min((min_count - 0.5) / market_count, 1.0)
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter((F.size("items") > 1) & (F.col("freq") >= min_count)).select(
        F.array_join(F.sort_array("items"), ",").alias("tag_set"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("markets"),
        (F.col("freq") / market_count).alias("support"),
    )
