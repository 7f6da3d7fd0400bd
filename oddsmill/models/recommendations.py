"""Market recommendations for wallets.

The model assumes a wallet picks a category by preference, then a market within it by popularity.
Preferences are the wallet's category counts, smoothed towards the global distribution. The
smoothing strength is selected by leave-one-out likelihood over each wallet's markets.

A wallet's best markets therefore rank highest either in its own categories or overall, so the
exact top-k can be found without scoring every wallet against every market.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmill.functions.times import timestamp_literal
from oddsmill.operators.joins import skew_join
from oddsmill.operators.ordered import row_count, running
from oddsmill.runtime.scratch import materialize, materialize_with_metrics
from oddsmill.sources.stored import TableReader

# Candidate smoothing strengths, as market pseudo-counts. The last is effectively pure popularity.
_SMOOTHING_STRENGTHS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 64.0, 1e6)
# Group key for the overall ranking. Categories are lowercase, so it cannot collide with one.
_ALL_CATEGORIES = "ALL"
_RANKS_PER_BLOCK = 64


def recommend_markets(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 6, 1, tzinfo=timezone.utc),
    places: int = 10,
) -> DataFrame:
    """Train on trades before `as_of` and recommend open markets to each wallet.

    Markets a wallet has already traded are excluded. ``score`` is the predicted probability that
    the wallet trades the market next.
    """
    reader = TableReader(spark, data_dir)
    past_trades = reader.trades.filter(F.col("ts") < timestamp_literal(as_of))
    interactions = materialize(
        past_trades.select("proxy_wallet", "condition_id").distinct()
    )
    markets, metrics = materialize_with_metrics(
        _get_traded_markets(interactions, reader.markets, as_of), pairs=F.sum("traders")
    )
    num_interactions = metrics["pairs"] or 1
    market_details = markets.select(
        "condition_id", "category", "category_pairs", "is_running"
    )
    preferences = materialize(
        skew_join(interactions, market_details, ["condition_id"], "inner")
        .groupBy("proxy_wallet", "category", "category_pairs")
        .agg(
            F.count("*").alias("traded"),
            F.count_if("is_running").alias("traded_running"),
        )
    )
    wallets = preferences.groupBy("proxy_wallet").agg(
        F.sum("traded").alias("history"),
        F.sum("traded_running").alias("traded_running"),
    )
    preferences = preferences.join(wallets.drop("traded_running"), "proxy_wallet")
    strength = _select_smoothing_strength(preferences, num_interactions)

    # Fetch enough candidates per ranking to leave `places` after excluding already traded markets.
    depth_expr = f"traded_running + {places} AS depth"
    requests = preferences.selectExpr(
        "proxy_wallet",
        "history",
        "category AS shelf",
        "traded / category_pairs AS liking",
        depth_expr,
    ).union(
        wallets.selectExpr(
            "proxy_wallet", "history", f"'{_ALL_CATEGORIES}'", "0D", depth_expr
        )
    )
    score = (
        F.col("traders")
        * (F.col("liking") + strength / num_interactions)
        / (F.col("history") + strength)
    )
    rank_window = Window.partitionBy("proxy_wallet").orderBy(
        F.desc("score"), "condition_id"
    )
    return (
        skew_join(
            _explode_ranks(requests),
            _rank_open_markets(markets),
            ["shelf", "rank"],
            "inner",
        )
        .groupBy("proxy_wallet", "condition_id")
        .agg(F.max(score).alias("score"))
        .join(interactions, ["proxy_wallet", "condition_id"], "left_anti")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("proxy_wallet", "place", "condition_id", "score")
    )


def _explode_ranks(requests: DataFrame) -> DataFrame:
    """Emit one row per ``rank`` up to ``depth``, spreading large requests across tasks."""
    block_starts = F.expr(f"explode(sequence(1L, depth, {_RANKS_PER_BLOCK}))")
    blocks = requests.withColumn("top", block_starts).repartition(
        "proxy_wallet", "shelf", "top"
    )
    ranks = F.sequence("top", F.least("depth", F.col("top") + _RANKS_PER_BLOCK - 1))
    return blocks.withColumn("rank", F.explode(ranks))


def _get_traded_markets(
    interactions: DataFrame, stored_markets: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each traded market with its category, trader count and the category's summed count."""
    market_details = stored_markets.groupBy("condition_id").agg(
        F.min(F.lower(F.trim("category"))).alias("category"),
        F.bool_or(F.col("end_date") >= timestamp_literal(as_of)).alias("is_running"),
    )
    markets = (
        interactions.groupBy("condition_id")
        .agg(F.count("*").alias("traders"))
        .join(market_details, "condition_id", "left")
        .fillna({"category": "", "is_running": False})
    )
    category_totals = markets.groupBy("category").agg(
        F.sum("traders").alias("category_pairs")
    )
    return skew_join(markets, category_totals, ["category"], "inner")


def _rank_open_markets(markets: DataFrame) -> DataFrame:
    """Rank open markets by trader count, both within their category and overall."""
    candidates = markets.filter("is_running").selectExpr(
        "condition_id",
        "traders",
        f"explode(array(category, '{_ALL_CATEGORIES}')) AS shelf",
    )
    return running(
        candidates,
        ["shelf"],
        [F.desc("traders"), "condition_id"],
        {"rank": row_count()},
    )


def _select_smoothing_strength(preferences: DataFrame, num_interactions: int) -> float:
    """Return the smoothing strength with the highest leave-one-out likelihood."""
    traded_count = F.col("traded")
    prior = F.col("category_pairs") / num_interactions
    log_likelihoods = (
        F.sum(
            traded_count
            * F.log(
                (traded_count - 1 + strength * prior)
                / (F.col("history") - 1 + strength)
            )
        )
        for strength in _SMOOTHING_STRENGTHS
    )
    scores = preferences.agg(*log_likelihoods).first()
    return max(zip((value or 0.0 for value in scores), _SMOOTHING_STRENGTHS))[1]
