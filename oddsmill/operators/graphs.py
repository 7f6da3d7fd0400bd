"""PageRank and community detection on weighted edges (``source``, ``target``, ``weight``).

Every step is a join and a sum, so a high-degree node's edges are never collected in one task.
Large node state is never broadcast, so driver memory use does not grow with the graph.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.operators.joins import remap_column, skew_join, disable_broadcast
from oddsmill.runtime.scratch import (
    IterationState,
    leaves_only_its_result,
    materialize,
    materialize_with_metrics,
)

# PageRank iterations between checkpoints.
_STEPS = 4
# Chance that a node may move in a sweep. If all moved at once, neighbours would just swap.
_MOVABLE_NODE_PERCENT = 60
# Broadcast the state of up to this many nodes to avoid shuffles in the later, smaller levels.
_FEW_NODES = 20_000


@leaves_only_its_result
def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``weight_out``, ``weight_in`` and ``score``.

    Dangling nodes distribute their score over all nodes. Scores average 1, and each has a relative
    error of at most `tolerance`. The bound holds because the fixed point is linear in the teleport
    term: if a batch of iterations changes no score by more than some fraction of that node's
    teleport contribution over the batch, every score is within that fraction of its limit.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, got)"
    )
    weights = F.sum("sent").alias("weight_out"), F.sum("got").alias("weight_in")
    nodes, graph_metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(*weights), size=F.count("*")
    )
    if not graph_metrics["size"]:
        return nodes.withColumn("score", F.lit(1.0))
    out_weights = disable_broadcast(nodes.selectExpr("node AS source", "weight_out"))
    share = (damping * F.col("weight") / F.col("weight_out")).alias("share")
    transitions = materialize(
        skew_join(edges, out_weights, ["source"], "inner").select(
            "source", "target", share
        )
    )

    def propagate_scores(state: DataFrame, teleport: float) -> DataFrame:
        """Compute ``next_score`` after `_STEPS` iterations, each adding `teleport` to all nodes."""
        inflow = state.select("node", F.col("score") - teleport).toDF(
            "source", "inflow"
        )
        score = F.coalesce("inflow", F.lit(0.0)) + teleport
        for _ in range(_STEPS):
            inflow = (
                skew_join(transitions, disable_broadcast(inflow), ["source"], "left")
                .groupBy(F.col("target").alias("source"))
                .agg(F.sum(F.col("share") * score).alias("inflow"))
            )
        state = state.join(
            disable_broadcast(inflow.toDF("node", "inflow")), "node", "left"
        )
        return state.withColumn("next_score", score).drop("inflow")

    # Starting from zero, the first batch yields each node's score per unit of teleport.
    state = propagate_scores(nodes.withColumn("score", F.lit(0.0)), teleport=1.0)
    state, teleport = state.withColumn("per_unit", F.col("next_score")), 1.0
    checkpoints = IterationState()
    while True:
        state, metrics = checkpoints.advance(
            state,
            change=F.expr("max(abs(next_score - score) / per_unit)"),
            total=F.sum("next_score"),
            passed_on=F.expr("sum(IF(weight_out > 0, next_score, 0))"),
        )
        state = state.drop("score").withColumnRenamed("next_score", "score")
        # Normalizing to a mean of 1 can double the error.
        if metrics["change"] / teleport <= tolerance / (2 + tolerance):
            score = F.col("score") * graph_metrics["size"] / metrics["total"]
            return state.select(*nodes.columns, score.alias("score"))
        teleport = (metrics["total"] - damping * metrics["passed_on"]) / graph_metrics[
            "size"
        ]
        state = propagate_scores(state, teleport)


@leaves_only_its_result
def louvain(edges: DataFrame, min_gain: float = 0.001, seed: int = 0) -> DataFrame:
    """Assign each ``node`` a ``community`` using the Louvain method (Blondel et al. 2008).

    Edges are treated as undirected. Nodes move to the neighbouring community that improves
    modularity most, until the gain is below `min_gain`. Communities then become the nodes of a
    smaller graph, and this repeats until a whole level gains less than `min_gain`. Community
    labels are node IDs.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, peer)", "weight"
    )
    graph, metrics = materialize_with_metrics(
        _merge_parallel_edges(symmetric_edges), weight=F.sum("weight")
    )
    total = float(metrics["weight"] or 0)
    labels = graph.selectExpr("node", "node AS community").distinct()
    if not total:
        return labels
    degrees, modularity = _compute_degrees_and_modularity(graph, total)
    while True:
        assignments = _move_nodes(graph, degrees, total, min_gain, seed).select(
            "node", "community"
        )
        assignments = disable_broadcast(assignments)
        graph = materialize(
            _merge_parallel_edges(
                remap_column(
                    remap_column(graph, "node", assignments), "peer", assignments
                )
            )
        )
        degrees, new_modularity = _compute_degrees_and_modularity(graph, total)
        if new_modularity > modularity:
            labels = remap_column(labels, "community", assignments)
        if new_modularity < modularity + min_gain:
            return labels
        modularity = new_modularity


def _merge_parallel_edges(graph: DataFrame) -> DataFrame:
    return graph.groupBy("node", "peer").agg(F.sum("weight").alias("weight"))


def _compute_degrees_and_modularity(
    graph: DataFrame, total: float
) -> tuple[DataFrame, float]:
    """Return each node's weighted ``degree`` and the modularity with one community per node."""
    degrees = graph.groupBy("node").agg(
        F.sum("weight").alias("degree"),
        F.expr("sum(IF(node = peer, weight, 0))").alias("inside"),
    )
    modularity_term = F.col("inside") / total - F.pow(F.col("degree") / total, 2)
    degrees, metrics = materialize_with_metrics(
        degrees, modularity=F.sum(modularity_term)
    )
    return degrees.drop("inside"), metrics["modularity"]


def _move_nodes(
    graph: DataFrame, degrees: DataFrame, total: float, min_gain: float, seed: int
) -> DataFrame:
    """Run Louvain's local moving phase from singleton communities until it converges or stalls."""
    # A zero-weight self-loop makes each node's current community one of its candidates.
    adjacency = graph.filter("node != peer").union(
        degrees.selectExpr("node", "node", "0L")
    )
    adjacency = skew_join(adjacency, disable_broadcast(degrees), ["node"], "left")
    adjacency, graph_metrics = materialize_with_metrics(
        adjacency, nodes=F.expr("count_if(node = peer)")
    )
    join_hint = "broadcast" if graph_metrics["nodes"] <= _FEW_NODES else "shuffle_hash"
    state = degrees.withColumn("community", F.col("node"))
    # Track the modularity before each sweep, up to an additive constant.
    checkpoints, history = IterationState(), []
    for sweep in count():
        # Between two singletons, only the higher ID moves, which prevents swaps (Lu et al. 2015).
        may_move = f"""IF(own_size = 1 AND best.size = 1,
            best.community < own,
            pmod(xxhash64(node, {sweep}, {seed}), 100) < {_MOVABLE_NODE_PERCENT})"""
        next_state = _find_best_communities(
            adjacency, state, total, join_hint
        ).selectExpr(
            "node",
            "degree",
            f"IF({may_move}, best.community, own) AS community",
            "own_gain",
            "2 * (best.gain - own_gain) AS on_offer",
        )
        state, metrics = checkpoints.advance(
            next_state, won=F.sum("own_gain"), on_offer=F.sum("on_offer")
        )
        history.append(metrics["won"] / total)
        # Simultaneous moves can cancel out, so the potential gain may never be realized.
        has_stalled = len(history) > 3 and history[-1] - max(history[:-3]) < min_gain
        if metrics["on_offer"] / total < min_gain or has_stalled:
            break
    return state


def _find_best_communities(
    adjacency: DataFrame, state: DataFrame, total: float, join_hint: str
) -> DataFrame:
    """Return each node's current (``own``) and ``best`` community, assuming no other node moves.

    `join_hint` applies to the tables that have one row per node or community.
    """
    peers = state.selectExpr("node AS peer", "community").hint(join_hint)
    candidates = (
        skew_join(adjacency, peers, ["peer"], "left")
        .groupBy("node", "degree", "community")
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("bool_or(node = peer)").alias("is_own"),
        )
    )
    communities = state.groupBy("community").agg(
        F.sum("degree").alias("volume"), F.count("*").alias("size")
    )
    gain = f"weight - degree / {total!r}D * (volume - IF(is_own, degree, 0))"
    return (
        skew_join(candidates, communities.hint(join_hint), ["community"], "left")
        .groupBy("node", "degree")
        .agg(
            F.expr("max(IF(is_own, community, NULL))").alias("own"),
            F.expr("max(IF(is_own, size, NULL))").alias("own_size"),
            F.expr(f"max(IF(is_own, {gain}, NULL))").alias("own_gain"),
            F.expr(f"max(struct({gain} AS gain, is_own, community, size))").alias(
                "best"
            ),
        )
    )
