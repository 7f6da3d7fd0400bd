"""Test approximate aggregates against exact results and ML models against held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import product

import numpy as np
import pytest

from oddsmill.definitions import definition
from oddsmill.jobs import MODELS
from oddsmill.models.recommendations import recommend_markets
from oddsmill.models.replies import (
    commenter_communities,
    build_reply_graph,
    reply_influence,
)
from oddsmill.models.resolution import predict_resolution
from oddsmill.models.segments import wallet_segments
from oddsmill.models.sketches import approx_active_traders, approx_trade_value_quantiles
from oddsmill.models.topics import comment_topics
from oddsmill.sources.stored import TableReader
from tests.building import at, comment, event, market, outcome, price, trade
from tests.comparing import assert_results_equal, rows, sql_result

JUNE = datetime(2025, 6, 1, tzinfo=timezone.utc)


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_empty_and_single_row_inputs(spark, folder, model):
    assert model(spark, folder.path).isEmpty()
    folder.write(
        stored_events=[event("1", title="Only event")],
        stored_comments=[comment("c")],
        stored_trades=[trade("h")],
    )
    assert not any(None in row for row in rows(model(spark, folder.path)))


def test_trader_estimates_are_close_to_exact_counts(spark, large_tables):
    select = "SELECT condition_id, date_trunc('week', ts AT TIME ZONE 'UTC')::DATE, proxy_wallet"
    trades = rows(sql_result(large_tables, f"{select} FROM stored_trades"))
    wallets = group_pairs(
        ((*scope, week), wallet)
        for condition_id, week, wallet in trades
        for scope in (("market", condition_id), ("all", ""))
    )
    estimates = rows(approx_active_traders(spark, large_tables))
    assert [row[:3] for row in estimates] == sorted(wallets)
    cumulative_wallets = defaultdict(set)
    for scope, condition_id, week, count, traders, traders_to_date in estimates:
        exact = wallets[scope, condition_id, week]
        cumulative_wallets[scope, condition_id].update(exact)
        assert count == len(exact)
        assert traders == pytest.approx(len(set(exact)), rel=0.03)
        assert traders_to_date == pytest.approx(
            len(cumulative_wallets[scope, condition_id]), rel=0.03
        )


def test_quantile_rank_error_is_within_one_percent(spark, large_tables):
    query = "SELECT condition_id, shares * price FROM stored_trades"
    values = group_pairs(rows(sql_result(large_tables, query)))
    estimates = rows(approx_trade_value_quantiles(spark, large_tables))
    assert len(estimates) == len(values)
    for condition_id, count, max_value, *quantiles in estimates:
        exact = values[condition_id]
        assert (count, max_value) == (len(exact), exact[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(exact, estimate) / count - 0.01 <= q
            assert bisect_right(exact, estimate) / count + 0.01 >= q


def test_segment_cost_is_close_to_best_of_ten_kmeans_runs(spark, large_tables):
    segments = wallet_segments(spark, large_tables).toPandas()
    points = np.c_[
        np.log1p(segments[["trades", "markets", "mean_value"]]), segments["buy_share"]
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(100):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    assignments = segments["segment"].to_numpy()
    assert set(assignments) == set(range(5))
    assert (squared_distances(assignments).argmin(axis=1) == assignments).mean() >= 0.99
    assert squared_distances(assignments).min(axis=1).sum() <= 1.1 * min(
        map(kmeans_cost, range(10))
    )


def test_segment_count_is_capped_by_distinct_feature_vectors(spark, folder):
    folder.write(
        stored_trades=[trade(name, name, shares=1.0 + (name == "c")) for name in "abc"]
    )
    segments = dict(
        rows(wallet_segments(spark, folder.path), "proxy_wallet", "segment")
    )
    assert segments["a"] == segments["b"] != segments["c"]


def test_prediction_brier_score_is_comparable_to_market_baseline(spark, large_tables):
    predictions_df = predict_resolution(spark, large_tables)
    holdout_filter = f"place = 0 AND closed_time >= '{JUNE}'"
    query = f"SELECT market_id, forecast, won FROM ({definition('forecast_cases')}) WHERE {holdout_filter}"
    assert_results_equal(
        predictions_df.drop("probability"), sql_result(large_tables, query)
    )
    forecast, won, probability = np.array(
        rows(predictions_df, "forecast", "won", "probability")
    ).T
    assert np.mean((probability - won) ** 2) <= np.mean((forecast - won) ** 2) + 0.01


def test_category_bias_is_learned_without_label_leakage(spark, folder):
    def predict(past_winner, later_winner):
        def closed_market(index, day, first_wins):
            payouts = '["1", "0"]' if first_wins else '["0", "1"]'
            fields = {
                "category": "AB"[index % 2],
                "clob_token_ids": ["t"],
                "closed": True,
            }
            return market(
                str(index), closed_time=at(days=day), outcome_prices=payouts, **fields
            )

        train_markets = [
            closed_market(index, 10, past_winner(index)) for index in range(200)
        ]
        folder.write(
            stored_markets=[
                *train_markets,
                closed_market(200, 170, later_winner),
                closed_market(201, 170, later_winner),
            ],
            stored_outcomes=[outcome(1, "t")],
            stored_prices=[
                price(1, at(), 0.5),
                price(1, at(days=169.5), float(later_winner)),
            ],
        )
        return dict(
            rows(predict_resolution(spark, folder.path), "market_id", "probability")
        )

    predictions = predict(lambda index: index % 2 == 0, later_winner=True)
    assert predictions["200"] > 0.7 and predictions["201"] < 0.3
    assert predict(lambda index: index % 2 == 0, later_winner=False) == pytest.approx(
        predictions
    )
    assert predict(lambda _: True, later_winner=False) == {"200": 0.5, "201": 0.5}


def test_recommendations_beat_popularity_baseline_on_holdout_trades(
    spark, large_tables
):
    def get_interactions(predicate):
        query = (
            f"SELECT proxy_wallet, condition_id FROM stored_trades WHERE {predicate}"
        )
        return set(rows(sql_result(large_tables, query)))

    train = get_interactions(f"ts < '{JUNE}'")
    holdout = get_interactions(f"ts >= '{JUNE}'")
    active_query = (
        f"SELECT DISTINCT condition_id FROM stored_markets WHERE end_date >= '{JUNE}'"
    )
    trader_counts = Counter(condition_id for _, condition_id in train)
    candidates = [
        item
        for item, in rows(sql_result(large_tables, active_query))
        if item in trader_counts
    ]
    candidates.sort(key=trader_counts.get, reverse=True)
    baseline = {
        (wallet, condition_id)
        for wallet in group_pairs(train)
        for condition_id in [
            item for item in candidates if (wallet, item) not in train
        ][:10]
    }

    recommendations = rows(recommend_markets(spark, large_tables))
    recommended_pairs = {
        (wallet, condition_id) for wallet, _, condition_id, _ in recommendations
    }
    assert len(recommended_pairs) == len(baseline) and not recommended_pairs & train
    assert {condition_id for _, condition_id in recommended_pairs} <= set(candidates)
    rankings = group_pairs(
        (wallet, (rank, -score)) for wallet, rank, _, score in recommendations
    )
    for ranking in rankings.values():
        ranks, scores = zip(*ranking)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
    assert len(recommended_pairs & holdout) > 1.5 * len(baseline & holdout)


def test_recommends_all_untraded_markets_when_fewer_than_limit(spark, folder):
    market_ids = [f"m{index}" for index in range(30)]
    folder.write(
        stored_markets=[
            market(market_id, condition_id=market_id, end_date=JUNE)
            for market_id in market_ids
        ],
        stored_trades=[
            trade(wallet + market_id, wallet, condition_id=market_id)
            for wallet, count in [("all", 30), ("most", 28)]
            for market_id in market_ids[:count]
        ],
    )
    recommendations_df = recommend_markets(spark, folder.path).drop("score")
    assert rows(recommendations_df) == [("most", 1, "m28"), ("most", 2, "m29")]


def test_influence_ignores_self_replies_and_orphaned_replies(spark, folder):
    thread = [
        ("a", None, "ann"),
        ("b", "a", "bob"),
        ("c", "a", "bob"),
        ("d", "a", "ann"),
    ]
    folder.write(
        stored_comments=[comment(*values) for values in [*thread, ("e", "gone", "cy")]]
    )
    influence_df = reply_influence(spark, folder.path)
    assert rows(influence_df.drop("score")) == [("ann", 0, 2), ("bob", 2, 0)]
    scores = dict(rows(influence_df, "user_address", "score"))
    assert scores == pytest.approx({"ann": 2 * 1.85 / 2.85, "bob": 2 / 2.85}, rel=0.01)


def test_community_modularity_is_close_to_sequential_louvain(spark, large_tables):
    communities = rows(commenter_communities(spark, large_tables))
    community_of = {user: community for user, community, _ in communities}
    members = group_pairs((community, user) for user, community, _ in communities)
    for _, label, size in communities:
        assert (label, size) == (min(members[label]), len(members[label]))

    edges = Counter()
    for source, target, weight in rows(
        build_reply_graph(TableReader(spark, large_tables).comments)
    ):
        edges.update({(source, target): weight, (target, source): weight})
    assert modularity(contract_graph(edges, community_of)) > 0.99 * sequential_louvain(
        edges
    )


def contract_graph(edges, community_of):
    contracted = Counter()
    for (node, neighbor), weight in edges.items():
        contracted[community_of[node], community_of[neighbor]] += weight
    return contracted


def modularity(edges):
    """Return the graph's modularity, treating each node as its own community."""
    weights_by_node = group_pairs((node, weight) for (node, _), weight in edges.items())
    total = edges.total()
    return sum(
        edges[node, node] / total - (sum(weights) / total) ** 2
        for node, weights in weights_by_node.items()
    )


def sequential_louvain(edges):
    """Run Louvain to convergence, moving one node at a time, and return the final modularity."""
    adjacency = group_pairs(
        (node, (neighbor, weight)) for (node, neighbor), weight in edges.items()
    )
    degree = {
        node: sum(weight for _, weight in neighbors)
        for node, neighbors in adjacency.items()
    }
    community_of = {node: node for node in adjacency}
    volume = dict(degree)
    total = edges.total()
    previous = None
    while previous != community_of:
        previous = dict(community_of)
        for node, neighbors in adjacency.items():
            volume[community_of[node]] -= degree[node]
            link_weights = Counter({community_of[node]: 0})
            for neighbor, weight in neighbors:
                link_weights[community_of[neighbor]] += weight * (neighbor != node)
            best = max(
                link_weights,
                key=lambda label: link_weights[label] * total
                - degree[node] * volume[label],
            )
            community_of[node] = best
            volume[best] += degree[node]
    contracted = contract_graph(edges, community_of)
    return (
        sequential_louvain(contracted)
        if len(contracted) < len(edges)
        else modularity(edges)
    )


def test_rare_words_determine_topic_in_large_vocabulary(spark, folder):
    # Synthetic vocabulary.
    common_text = " ".join(map("".join, product("abcdefghijkl", repeat=4)))
    bodies_by_event = {"wordy": [common_text] * 6, "rare": ["zyzzyva quokka"] * 5}
    bodies_by_event |= {
        str(n): [" ".join(map("".join, product("mnopqrst", repeat=3)))] * 200
        for n in range(4)
    }
    folder.write(
        stored_events=map(event, bodies_by_event),
        stored_comments=[
            comment(f"{event_id}-{n}", event_id=event_id, body=body)
            for event_id, bodies in bodies_by_event.items()
            for n, body in enumerate(bodies)
        ],
    )
    distributions = group_pairs(
        (event_id, topic)
        for event_id, *topic in rows(
            comment_topics(spark, folder.path, topics=3),
            "event_id",
            "share",
            "topical_words",
        )
    )
    assert max(distributions["wordy"])[1] == 6 * 12**4 > 6 * 20_000
    share, topical_word_count = max(distributions["rare"])
    assert share > 0.6 and topical_word_count == 10


def test_recovers_latent_topics_from_noisy_comments(spark, folder):
    rng = random.Random(9)
    topic_words = [
        ["goal", "coach", "derby"],
        ["ballot", "mayor", "veto"],
        ["größe", "снег", "frost"],
    ]
    noise_words = ["the", "odds", "buy", "sell", "is", "cheap"]

    # Generate synthetic comment text.
    def generate_body(index):
        words = rng.choices(noise_words, k=4) + rng.choices(topic_words[index % 3], k=2)
        return " ".join(words).title()

    folder.write(
        stored_events=[event(str(index)) for index in range(31)],
        stored_comments=[
            comment(str(n), event_id=str(n % 30), body=generate_body(n))
            for n in range(600)
        ],
    )
    topics_df = comment_topics(spark, folder.path, topics=3)
    shares = rows(topics_df, "event_id", "share", "top_words")
    distributions = group_pairs((int(event_id), topic) for event_id, *topic in shares)
    assert [share for share, _ in distributions.pop(30)] == pytest.approx([1 / 3] * 3)
    assert len(distributions) == 30
    for index, distribution in distributions.items():
        share, words = max(distribution)
        assert sum(share for share, _ in distribution) == pytest.approx(1)
        assert share > 0.8 and set(words.split()[:3]) == set(topic_words[index % 3])
