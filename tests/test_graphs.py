import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from oddsmill.operators.graphs import louvain, page_rank
from oddsmill.operators.trees import (
    HOPS,
    connected_components,
    find_roots,
    mark_anchored,
)
from tests.building import create_df
from tests.comparing import rows

LINK_SCHEMA = "node INT, parent INT"
EDGE_SCHEMA = "source INT, target INT, weight BIGINT"


@pytest.mark.parametrize("length", [0, HOPS, HOPS + 1, (HOPS + 1) ** 2, 300])
def test_find_roots_handles_any_depth_and_returns_null_for_cycles(spark, length):
    chain = [(node, node - 1) for node in range(1, length + 1)]
    cycles = [(-1, -1), (-2, -3), (-3, -2), (-4, -3)]
    assert rows(find_roots(create_df(spark, LINK_SCHEMA, chain + cycles))) == [
        *((node, None, None) for node in range(-4, 0)),
        *((node, 0, node) for node, _ in chain),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_mark_anchored_matches_breadth_first_search(spark, seed):
    rng = random.Random(seed)
    random_links = [
        (rng.randrange(70), rng.choice([None, *range(80)])) for _ in range(90)
    ]
    links = [
        *random_links,
        *pairwise(range(100, 150)),
        (149, 0),
        (120, 120),
        (130, 110),
        (None, 3),
    ]
    anchors = {0, 1, 2}
    reachable = anchors | {None}
    while (
        frontier := {node for node, parent in links if parent in reachable} - reachable
    ):
        reachable |= frontier

    marked_df = mark_anchored(
        create_df(spark, LINK_SCHEMA, links), create_df(spark, "id INT", zip(anchors))
    )
    assert Counter(rows(marked_df)) == Counter(
        (*link, link[1] in reachable) for link in links
    )


def test_connected_components_are_labeled_by_min_node_id(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(200), 200)
    groups = [nodes[:120], nodes[120:190], nodes[190:192], nodes[192:193]]
    edges = [
        *pairwise(groups[0]),
        *((max(group), node) for group in groups[1:] for node in group),
    ]
    expected = {
        node: min(group) for group in groups for node in group if node != min(group)
    }
    assert rows(connected_components(create_df(spark, LINK_SCHEMA, edges))) == sorted(
        expected.items()
    )


def test_page_rank_is_within_one_percent_of_exact_solution(spark):
    rng = random.Random(7)
    # Include a hub, a two-node rank sink, a long chain and dangling nodes.
    edges = Counter(
        (rng.randrange(1, 150), rng.choice([0, rng.randrange(170)])) for _ in range(400)
    )
    edges.update(
        [(0, 170), (170, 171), (171, 170), (0, 172), *pairwise(range(172, 200))]
    )
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges[source, target] for target in nodes] for source in nodes], float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transitions = (weights / weights.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions, np.full(len(nodes), 0.15)
    )

    ranks_df = page_rank(
        create_df(spark, EDGE_SCHEMA, [(*edge, count) for edge, count in edges.items()])
    )
    assert dict(rows(ranks_df, "node", "score")) == pytest.approx(
        dict(zip(nodes, expected)), rel=0.01
    )


def test_louvain_separates_cliques_connected_by_bridges(spark):
    cliques = [range(start, start + 8) for start in range(0, 40, 8)]
    clique_edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    bridges = [(left[0], right[1]) for left, right in pairwise(cliques)]
    labels = dict(
        rows(
            louvain(
                create_df(
                    spark, EDGE_SCHEMA, [(*edge, 1) for edge in clique_edges + bridges]
                )
            )
        )
    )
    assert [len({labels[node] for node in clique}) for clique in cliques] == [1] * 5
    assert len(set(labels.values())) == 5


@pytest.mark.parametrize("seed", range(3))
def test_louvain_assigns_one_community_per_isolated_pair(spark, seed):
    pairs = [(node, node + 1, 1) for node in range(0, 100, 2)]
    labels = dict(rows(louvain(create_df(spark, EDGE_SCHEMA, pairs), seed=seed)))
    assert all(labels[source] == labels[target] for source, target, _ in pairs)
    assert len(set(labels.values())) == len(pairs)
