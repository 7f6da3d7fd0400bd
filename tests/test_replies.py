from oddsmill.models.replies import commenter_communities, reply_influence
from oddsmill.operators import graphs
from tests.building import comment
from tests.comparing import rows

# Two pairs of synthetic users who reply only within their own pair.
COMMENTS = [
    comment("1", author="ann"),
    comment("2", "1", "bob"),
    comment("3", "2", "ann"),
    comment("4", author="cy"),
    comment("5", "4", "di"),
    comment("6", "5", "cy"),
]


def test_reply_influence_does_not_broadcast_the_graph(spark, folder, written_plans):
    influence = reply_influence(
        spark, folder.write(stored_comments=COMMENTS), damping=0.5
    )
    assert rows(influence) == [(user, 1, 1, 1.0) for user in ("ann", "bob", "cy", "di")]
    assert written_plans and not any(
        "BroadcastExchange" in plan for plan in written_plans
    )


def test_community_detection_does_not_broadcast_large_graphs(
    spark, folder, written_plans, monkeypatch
):
    monkeypatch.setattr(graphs, "_FEW_NODES", 1)
    members = commenter_communities(spark, folder.write(stored_comments=COMMENTS))
    assert rows(members) == [
        ("ann", "ann", 2),
        ("bob", "ann", 2),
        ("cy", "cy", 2),
        ("di", "cy", 2),
    ]
    assert written_plans and not any(
        "BroadcastExchange" in plan for plan in written_plans
    )
