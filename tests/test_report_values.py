"""Test reports on small datasets against manually calculated expected values."""

import math
from datetime import date

import pytest

from oddsmill.jobs import JOBS
from tests.building import (
    Folder,
    at,
    comment,
    event,
    feed_line,
    market,
    outcome,
    position_line,
    price,
    profile,
    trade,
    trade_line,
)
from tests.comparing import rows


def day(offset):
    return date(2025, 1, 1 + offset)


def reaction(reaction_id, user):
    return {"reaction_id": reaction_id, "reaction_type": "HEART", "user_address": user}


def resolved(market_id, token_ids, payouts='["1", "0"]'):
    closed_fields = {"closed": True, "closed_time": at(days=2)}
    return market(
        market_id, clob_token_ids=token_ids, outcome_prices=payouts, **closed_fields
    )


def daily_prices(outcome_id, *values):
    return [price(outcome_id, at(days=n), value) for n, value in enumerate(values)]


# Maps each job name to (input tables, expected rows).
CASES = {
    "audit_feed_pages": (
        {
            "market_feed": [
                *(feed_line(seq, {}, page_limit=2) for seq in (1, 2, 2)),
                feed_line(3, {}, page_offset=2, page_limit=2),
                feed_line(4, None, page_offset=7, page_limit=2),
            ],
            "comment_feed": [
                feed_line(5, "?", "e", page_offset=4),
                feed_line(6, None, "f", fetch_error="502"),
            ],
        },
        [
            ("comments", 1, "e", 1, 1, 4, 0, 0, "short", True),
            ("comments", 1, "f", 1, 0, 0, 0, 0, "failed", False),
            ("markets", 1, "", 3, 3, 0, 2, 1, "empty", False),
        ],
    ),
    "feed_field_presence": (
        {
            "market_feed": [
                *[feed_line(1, {"a": "", "b": None})] * 2,
                feed_line(2, {"a": None}),
                feed_line(3, "[]"),
                feed_line(4, {"b": []}, run_id=2),
            ]
        },
        [
            ("markets", 1, "a", 1, 1, 0),
            ("markets", 1, "b", 0, 1, 1),
            ("markets", 2, "a", 0, 0, 1),
            ("markets", 2, "b", 1, 0, 0),
        ],
    ),
    "verify_counters": (
        {
            "stored_outcomes": [outcome(1, "a", prices_count=5), outcome(2, "b")],
            "stored_prices": daily_prices(1, 0.1, 0.2) + daily_prices(9, 0.1),
            "stored_events": [
                event("1", comment_count=1),
                event("2", comment_count=3),
                event("3"),
            ],
            "stored_comments": [
                comment("c", reactions=[reaction("r", "x"), reaction("r", "y")])
            ],
        },
        [
            ("comment_count", "2", 3, 0, 3),
            ("prices_count", "a", 5, 2, 3),
            ("reaction_count", "c", 0, 1, -1),
        ],
    ),
    "event_overview": (
        {
            "stored_events": [event("1", title="t", last_offset=4), event("2")],
            "stored_markets": [
                market("9", event_ids=["1", "1"], volume_num=5.0, closed=False),
                market("10", event_ids=["1"], volume_num=5.0),
                market("0", event_ids=["1"], closed=True),
            ],
            "stored_comments": [
                comment("a", created_at=at(hours=3)),
                comment("b"),
                comment("c", author="bob"),
            ],
        },
        [
            ("1", "t", 4, 3, 1, 10.0, "10", 3, 2, at(hours=3)),
            ("2", None, None, 0, 0, None, None, 0, 0, None),
        ],
    ),
    "user_activity": (
        {
            "stored_profiles": [profile("ann", "w"), profile("bob")],
            "stored_comments": [
                comment(
                    "a",
                    report_count=2,
                    reactions=[reaction("r", "bob"), reaction(None, "bob")],
                ),
                comment(
                    "b",
                    report_count=1,
                    reactions=[reaction("r", "bob"), reaction("s", "bob")],
                ),
            ],
            "stored_trades": [
                trade("1", shares=4.0),
                trade("2", side="MERGE", ts=at(days=1)),
            ],
        },
        [
            ("ann", 2, 1, 3, 0, 2, 1, 2.5, at(), at(days=1)),
            ("bob", 0, 0, 0, 2, 0, 0, 0.0, None, None),
        ],
    ),
    "trailing_price_intervals": (
        {
            "stored_prices": [
                price(1, at(hours=-168), 0.9),
                price(1, at(hours=-168, milliseconds=1), 0.1),
                price(1, at(hours=-6), 0.6),
                price(1, at(minutes=-1), 0.3),
                price(1, at(), 0.5),
            ]
        },
        [
            (1, "1d", 3, 0.6, 0.5, 0.3, 0.6, -0.1),
            (1, "1h", 2, 0.3, 0.5, 0.3, 0.5, 0.2),
            (1, "1m", 1, 0.5, 0.5, 0.5, 0.5, 0.0),
            (1, "1w", 4, 0.1, 0.5, 0.1, 0.6, 0.4),
            (1, "6h", 2, 0.3, 0.5, 0.3, 0.5, 0.2),
            (1, "max", 5, 0.9, 0.5, 0.1, 0.9, -0.4),
        ],
    ),
    "rolling_price_volatility": (
        {
            "stored_prices": [
                *daily_prices(1, 0.9, 0.4),
                price(1, at(hours=23), 0.2),
                price(1, at(days=3), 0.8),
            ]
        },
        [
            (1, day(0), 0.2, False, None, None),
            (1, day(1), 0.4, False, 0.2, None),
            (1, day(2), 0.4, True, 0.0, math.sqrt(0.02)),
            (1, day(3), 0.8, False, 0.4, 0.2),
        ],
    ),
    "outcome_price_sums": (
        {
            "stored_outcomes": [outcome(1, "a"), outcome(2, "b")],
            "stored_prices": [
                *daily_prices(1, 0.5, 0.5, 0.1),
                *daily_prices(2, 0.5, 0.51),
                price(2, at(minutes=59), 0.6),
            ],
        },
        [("m", at(), 2, 1.1, 59 * 60_000)],
    ),
    "price_calibration": (
        {
            "stored_markets": [
                resolved("m", ["a", "b"]),
                resolved("n", ["c", "d"], '["0", "1"]'),
            ],
            "stored_outcomes": list(map(outcome, range(4), "abcd")),
            "stored_prices": [
                *daily_prices(0, 0.1, 1.0, 0.5),
                price(1, at(days=-90), 0.2),
                price(2, at(), 0.9),
                price(3, at(days=1, milliseconds=1), 0.5),
            ],
        },
        [(2, 1, 0, 0.2, 0.04), (9, 2, 1, 0.95, 0.405)],
    ),
    "daily_trade_bars": (
        {
            "stored_trades": [
                trade("b", price=0.8),
                trade("a", "v", price=0.4, shares=2.0),
                trade("0", price=0.2, shares=7.0, ts=at(hours=23)),
                trade("z", price=0.9, shares=0.0),
            ]
        },
        [("yes", day(0), 0.4, 0.8, 0.2, 0.2, 3, 2, 10.0, 3.0, 0.3)],
    ),
    "wallet_profit": (
        {
            "stored_outcomes": [outcome(1, "yes")],
            "stored_prices": daily_prices(1, 0.1, 0.7),
            "stored_trades": [
                trade("a", shares=10.0),
                trade("b", side="SELL", shares=4.0, price=0.75),
                trade("c", asset="unlisted", shares=2.0, price=0.25),
                trade("d", "v", side="SELL", asset="unlisted", price=0.4),
                trade("e", "u", side="MERGE", asset="unlisted"),
            ],
        },
        [("v", 1, 0.0, 0.4, -0.4, 0.0), ("w", 2, 5.5, 3.0, 5.0, 2.5)],
    ),
    "reconcile_positions": (
        {
            "stored_profiles": [profile("ann", "w")],
            "stored_trades": [
                trade("a", shares=5.0),
                trade("b", asset="no", shares=4.0),
            ],
            "wallet_feed": [
                *(position_line(seq, "w", size=1.5) for seq in (1, 2)),
                position_line(3, "w", asset="no"),
                position_line(4, "w", asset="gift"),
                trade_line(5, "w", 1, side="SELL", size=2.0),
            ],
        },
        [
            ("w", "gift", 1.0, 0, 0.0, 1.0, "no_trades"),
            ("w", "no", 1.0, 1, 4.0, -3.0, "mismatch"),
            ("w", "yes", 3.0, 2, 3.0, 0.0, "match"),
        ],
    ),
    "holder_concentration": (
        {
            "stored_profiles": [profile(wallet, wallet) for wallet in "abcd"],
            "wallet_feed": [
                position_line(seq, wallet, size=size)
                for seq, (wallet, size) in enumerate(zip("ccbad", [3, 1, 4, 2, 0]))
            ],
        },
        [("yes", 3, 10.0, "b", 0.4, 0.36)],
    ),
    "wallet_forecast_skill": (
        {
            "stored_markets": [
                resolved("m", ["yes", "no"]),
                resolved("n", ["no", "yes"]),
            ],
            "stored_trades": [
                trade("a", price=0.1, shares=3.0),
                trade("b"),
                trade("c", asset="no"),
                trade("d", price=0.9, ts=at(days=2)),
                trade("e", "v", side="SELL"),
            ],
        },
        [("w", 2, 1, 0.7, 0.3 / math.sqrt(0.16 + 0.25))],
    ),
    "comments_around_price_jumps": (
        {
            "stored_markets": [market("m", clob_token_ids=["a"], event_ids=["1", "1"])],
            "stored_outcomes": [outcome(1, "a")],
            "stored_prices": [
                *daily_prices(1, 0.2, 0.3, 0.39),
                price(1, at(days=3, milliseconds=1), 0.9),
            ],
            "stored_comments": [
                comment(str(hours), created_at=at(hours=hours))
                for hours in (-0.1, 0, 24, 48, 48.1)
            ],
        },
        [("m", at(days=1), 0.3, 0.1, 1, 2, 1)],
    ),
    "correlated_markets": (
        {
            "stored_markets": [
                market(name, clob_token_ids=[name], event_ids=["1", "2"])
                for name in "abcd"
            ],
            "stored_outcomes": list(map(outcome, range(4), "abcd")),
            "stored_prices": [
                *daily_prices(0, *[0.2, 0.4] * 6),
                *daily_prices(1, *[0.9, 0.8] * 5, 0.9),
                *daily_prices(2, *(n / 20 for n in range(12))),
                *daily_prices(3, *[0.2, 0.4] * 5),
            ],
        },
        [("a", "b", 10, -1.0), ("a", "c", 11, None), ("b", "c", 10, None)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, start_ahead):
    root = tmp_path_factory.mktemp("by-hand")
    input_dirs = {
        name: Folder(root / name).write(**tables) for name, (tables, _) in CASES.items()
    }
    return start_ahead(lambda name: rows(JOBS[name](spark, input_dirs[name])))


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_values(results, name):
    def approx_if_float(value):
        return pytest.approx(value, abs=1e-6) if isinstance(value, float) else value

    assert results[name].result() == [
        tuple(map(approx_if_float, row)) for row in CASES[name][1]
    ]
