"""Tree and graph traversal by pointer jumping.

Each iteration follows the paths extended by the previous one, so the iteration count is logarithmic
in the longest path. No step collects a node's children or an entire tree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.operators.joins import matching, prefilter_by_keys, skew_join, union_all
from oddsmill.runtime.scratch import (
    IterationState,
    leaves_only_its_result,
    materialize_with_metrics,
)

# Hops per iteration. Each iteration multiplies the distance covered by HOPS + 1.
HOPS = 5
# Levels traversed one at a time before falling back to pointer jumping over all edges.
_SINGLE_LEVELS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's ``root`` and ``depth``, given one (``node``, ``parent``) edge per node.

    A root is a parent with no edge of its own and has no output row. Both columns are null for
    nodes in a cycle and their descendants.
    """
    state = IterationState()
    initial_paths_df = edges.selectExpr("node", "parent AS root", "1L AS depth")
    paths_df, metrics = state.advance(initial_paths_df, links=F.count("*"))
    if not metrics["links"]:
        return paths_df
    depth = F.col("depth")
    # A path shorter than `max_depth` has reached its root.
    max_depth = 1
    while True:
        jumps_df = paths_df.selectExpr(
            "node AS root", "root AS further", "depth AS steps"
        )
        resolved_df = paths_df.filter(depth < max_depth)
        active_df = paths_df.filter(depth == max_depth)
        for _ in range(HOPS):
            active_df = skew_join(active_df, jumps_df, ["root"], "left").selectExpr(
                "node",
                "coalesce(further, root) AS root",
                "depth + coalesce(steps, 0) AS depth",
            )
        max_depth *= HOPS + 1
        paths_df, metrics = state.advance(
            resolved_df.union(active_df),
            at_the_limit=F.count_if(depth == max_depth - 1),
        )
        # Any deeper node would have an ancestor at the limit, so unresolved paths are in a cycle.
        if not metrics["at_the_limit"]:
            result_cols = (
                F.when(depth < max_depth, F.col(name)).alias(name)
                for name in ("root", "depth")
            )
            return paths_df.select("node", *result_cols)


def mark_anchored(edges: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Add an ``anchored`` flag to each (``node``, ``parent``) edge.

    An edge is anchored if a path from its parent reaches a node in `anchors_df` or ends in a null
    parent. A node may have several edges. A path pauses at such a node until one branch is anchored
    or all but one are dead ends, so the row count never grows.
    """
    anchor_flags_df = (
        anchors_df.toDF("parent").distinct().withColumn("is_anchor", F.lit(True))
    )
    # `tip` is the furthest node a path has reached, or null after a dead end.
    paths_df = skew_join(edges, anchor_flags_df, ["parent"], "left").selectExpr(
        *edges.columns,
        "parent AS tip",
        "parent IS NULL OR is_anchor IS NOT NULL AS anchored",
    )
    is_active = F.expr("NOT anchored AND tip IS NOT NULL")
    state, prev_anchored_count = IterationState(), 0
    while True:
        paths_df, metrics = state.advance(
            paths_df, open=F.count_if(is_active), anchored=F.count_if("anchored")
        )
        if not metrics["open"] or metrics["anchored"] == prev_anchored_count:
            return paths_df.drop("tip")
        prev_anchored_count = metrics["anchored"]
        active_df = paths_df.filter(is_active)
        # Every hop ends at the tip of an active path, and that frontier shrinks quickly.
        frontier_df = prefilter_by_keys(
            paths_df, active_df.selectExpr("tip AS node"), ["node"]
        )
        # A path that cycles back to its own node cannot anchor that node.
        jumps_df = (
            frontier_df.filter("anchored OR tip != node")
            .groupBy("node")
            .agg(
                F.expr("IF(bool_or(anchored) OR min(tip) != max(tip), node, min(tip))"),
                F.bool_or("anchored"),
            )
            .toDF("tip", "further", "arrives")
        )
        for _ in range(HOPS):
            active_df = skew_join(active_df, jumps_df, ["tip"], "left").selectExpr(
                *edges.columns, "further AS tip", "coalesce(arrives, false) AS anchored"
            )
        paths_df = paths_df.filter(~is_active).union(active_df)


def find_descendant_links(
    read_edges: Callable[[DataFrame | None], DataFrame], ids_df: DataFrame
) -> DataFrame:
    """Return the (``node``, ``parent``) edges that descend from any node in `ids_df`.

    `read_edges` must return at least the edges to the given ``parent`` values, or all edges for None.
    Most trees are shallow, so the first levels use key lookups. Only deeper trees need a full scan.
    """
    levels, parents_df = [], ids_df.toDF("parent")
    for _ in range(_SINGLE_LEVELS):
        children_df = matching(read_edges(parents_df), parents_df, ["parent"])
        level_df, metrics = materialize_with_metrics(children_df, links=F.count("*"))
        levels.append(level_df)
        if not metrics["links"]:
            break
        parents_df = level_df.selectExpr("node AS parent")
    else:
        levels.append(
            mark_anchored(read_edges(None), parents_df)
            .filter("anchored")
            .drop("anchored")
        )
    return union_all(levels).distinct()


@leaves_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a two-column undirected edge list with its component's smallest node.

    Returns ``node`` and ``component``. The smallest node in each component has no output row.

    Each iteration hooks every node to its smallest lower-valued neighbour, contracts the resulting
    trees, and continues with the edges that remain between them. Every two iterations at least
    halve the number of nodes in a component.
    """
    edges = edges.toDF("node", "parent")
    state = IterationState()
    labels_df = edges.toDF("node", "component").limit(0)
    while True:
        oriented_df = edges.filter("node != parent").selectExpr(
            "greatest(node, parent) AS node", "least(node, parent) AS parent"
        )
        edges, metrics = state.advance(oriented_df.distinct(), edges=F.count("*"))
        if not metrics["edges"]:
            return labels_df
        min_parents_df = edges.groupBy("node").agg(F.min("parent").alias("parent"))
        roots_df = find_roots(min_parents_df).select("node", "root")
        labels_df = _replace_with_roots(labels_df, "component", roots_df).union(
            roots_df
        )
        edges = _replace_with_roots(
            _replace_with_roots(edges, "node", roots_df), "parent", roots_df
        )


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, if it has one."""
    joined_df = skew_join(df, roots_df.toDF(column, "root"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("root", column)).select(*df.columns)
