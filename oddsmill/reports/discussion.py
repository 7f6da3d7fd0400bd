"""Reports on comments and their authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import HOUR_MS
from oddsmill.operators.joins import skew_join
from oddsmill.operators.temporal import with_time_window_totals
from oddsmill.operators.trees import find_roots
from oddsmill.reports.events import get_event_conditions
from oddsmill.reports.trades import trade_value
from oddsmill.sources.stored import TableReader


def with_parent_author(comments: DataFrame) -> DataFrame:
    """Add ``parent_author``, which is null if the parent comment is not in `comments`."""
    parents = comments.selectExpr(
        "comment_id AS parent_comment_id", "user_address AS parent_author"
    )
    # Most comments have no parent. They bypass the join to avoid skew on the null join key.
    replies = comments.filter("parent_comment_id IS NOT NULL")
    return skew_join(replies, parents, ["parent_comment_id"], "left").unionByName(
        comments.filter("parent_comment_id IS NULL"), allowMissingColumns=True
    )


def comment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment with its event, author, parent author, and reply and reaction counts."""
    reader = TableReader(spark, data_dir)
    comments = reader.comments.drop("reactions")
    reactions = (
        reader.reactions.groupBy("comment_id", "reaction_id")
        .agg(F.expr("bool_or(reaction_type = 'HEART') AS is_heart"))
        .filter("reaction_id IS NOT NULL")
        .groupBy("comment_id")
        .agg(F.count("*").alias("reactions"), F.count_if("is_heart").alias("hearts"))
    )
    events = reader.events.selectExpr("event_id", "title AS event_title")
    authors = reader.profiles.selectExpr(
        "address AS user_address", "user_name", "is_mod"
    )
    reply_counts = comments.groupBy(
        F.col("parent_comment_id").alias("comment_id")
    ).count()
    enriched = skew_join(with_parent_author(comments), events, ["event_id"], "left")
    enriched = skew_join(enriched, authors, ["user_address"], "left")
    enriched = enriched.join(reactions, "comment_id", "left").fillna(
        0, ["reactions", "hearts"]
    )
    return enriched.join(reply_counts, "comment_id", "left").selectExpr(
        "comment_id",
        "event_title",
        "user_name",
        "is_mod",
        "parent_author",
        "coalesce(count, 0) AS replies",
        "reactions",
        "hearts",
    )


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root, depth and thread size of each comment in the reply tree.

    A comment whose parent is not stored is treated as a root. All three values are null for
    comments in a parent cycle and for their descendants.
    """
    comments = TableReader(spark, data_dir).comments
    ids = comments.select("comment_id")
    edges = comments.selectExpr(
        "comment_id AS node", "parent_comment_id AS parent"
    ).dropna()
    valid_edges = skew_join(edges, ids.toDF("parent"), ["parent"], "left_semi")
    paths = find_roots(valid_edges)
    with_roots = ids.join(paths, ids["comment_id"] == paths["node"], "left").selectExpr(
        "comment_id",
        "IF(node IS NULL, comment_id, root) AS root_id",
        "CAST(IF(node IS NULL, 0, depth) AS INT) AS depth",
    )
    reply_counts = paths.groupBy(F.col("root").alias("root_id")).count()
    return skew_join(with_roots, reply_counts, ["root_id"], "left").selectExpr(
        *with_roots.columns,
        "IF(root_id IS NULL, NULL, coalesce(count, 0) + 1) AS thread_size",
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize comments, reactions and trades per user, including users with no activity."""
    reader = TableReader(spark, data_dir)
    address = F.col("user_address").alias("address")
    comment_stats = reader.comments.groupBy(address).agg(
        F.count("*").alias("comments"),
        F.count_distinct("event_id").alias("events_commented"),
        F.sum("report_count").alias("reports"),
    )
    reaction_stats = reader.reactions.groupBy(address).agg(
        F.count_distinct("reaction_id").alias("reactions_given")
    )
    trade_stats = reader.trades.groupBy("proxy_wallet").agg(
        F.count("*").alias("trades"),
        F.count_distinct("condition_id").alias("markets_traded"),
        F.sum(trade_value()).alias("traded_value"),
        F.min("ts").alias("first_trade_at"),
        F.max("ts").alias("last_trade_at"),
    )
    users = reader.profiles.select("address", "proxy_wallet")
    users = users.join(comment_stats, "address", "left").join(
        reaction_stats, "address", "left"
    )
    return (
        skew_join(users, trade_stats, ["proxy_wallet"], "left")
        .drop("proxy_wallet")
        .fillna(0)
    )


def trades_around_comments(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Aggregate the author's trades in the same event `hours` before and after each comment."""
    reader = TableReader(spark, data_dir)
    wallets = reader.profiles.selectExpr(
        "address AS user_address", "proxy_wallet"
    ).dropna()
    valid_comments = reader.comments.select(
        "comment_id", "event_id", "user_address", "created_at"
    ).dropna()
    comments = skew_join(valid_comments, wallets, ["user_address"], "inner")
    trades = skew_join(
        reader.trades, get_event_conditions(reader.markets), ["condition_id"], "inner"
    )
    with_totals = with_time_window_totals(
        comments,
        trades,
        keys=["proxy_wallet", "event_id"],
        at="created_at",
        event_at="ts",
        span_ms=hours * HOUR_MS,
        amounts={"trades": F.lit(1), "value": trade_value()},
    )
    total_cols = ["trades_before", "trades_after", "value_before", "value_after"]
    return with_totals.select(
        "comment_id", "event_id", "proxy_wallet", *total_cols
    ).fillna(0, total_cols)
