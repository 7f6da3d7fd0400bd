"""Influence ranking and community detection on the comment reply graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.operators.graphs import louvain, page_rank
from oddsmill.operators.joins import remap_column, skew_join, disable_broadcast
from oddsmill.operators.merge import generate_unique_numbers
from oddsmill.reports.discussion import with_parent_author
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.stored import TableReader


def build_reply_graph(comments: DataFrame) -> DataFrame:
    """Build author-to-parent-author edges weighted by reply count, excluding self-replies."""
    replies = with_parent_author(disable_broadcast(comments)).filter(
        "user_address != parent_author"
    )
    return replies.groupBy(
        F.col("user_address").alias("source"), F.col("parent_author").alias("target")
    ).agg(F.count("*").alias("weight"))


def _build_indexed_graph(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the reply graph's users with numeric ``node`` IDs, and its edges using those IDs.

    The graph is shuffled repeatedly, and numeric IDs are much smaller than addresses.
    """
    edges = materialize(build_reply_graph(comments))
    users = edges.selectExpr(
        "explode(array(source, target)) AS user_address"
    ).distinct()
    users = materialize(
        users.withColumn("node", generate_unique_numbers("user_address"))
    )
    for endpoint_col in ("source", "target"):
        edges = remap_column(edges, endpoint_col, disable_broadcast(users))
    return users, materialize(edges)


def reply_influence(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank users by replies received, giving more weight to replies from influential users.

    Each reply counts as a vote. ``score`` is the user's PageRank, normalized to a mean of 1.
    """
    users, edges = _build_indexed_graph(TableReader(spark, data_dir).comments)
    return (
        disable_broadcast(users)
        .join(page_rank(edges, damping), "node")
        .selectExpr(
            "user_address",
            "weight_out AS votes_given",
            "weight_in AS votes_received",
            "score",
        )
    )


def commenter_communities(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Detect communities of users in the reply graph with the Louvain algorithm.

    Each community's ID is its lowest member address.
    """
    users, edges = _build_indexed_graph(TableReader(spark, data_dir).comments)
    members = materialize(
        disable_broadcast(users).join(louvain(edges, seed=seed), "node")
    )
    communities = members.groupBy("community").agg(
        F.min("user_address").alias("community_id"),
        F.count("*").alias("community_size"),
    )
    labeled_members = skew_join(
        members, disable_broadcast(communities), ["community"], "inner"
    )
    return labeled_members.drop("community", "node")
