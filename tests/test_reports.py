"""Test reports, audits and their parameters on handwritten edge-case data."""

from datetime import timedelta

import pytest

from oddsmill.audits.integrity import audit_references, check_allowed_values
from oddsmill.definitions import definition
from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.jobs import AUDITS, JOBS, LOOKUPS, REPORTS
from oddsmill.reports.markets import stale_open_markets
from oddsmill.reports.prices import price_lookback, resample_prices
from oddsmill.sources.stored import run_sql
from tests import building as make
from tests.building import (
    at,
    comment,
    event,
    feed_line,
    market,
    outcome,
    price,
    profile,
    trade,
)
from tests.comparing import assert_results_equal, rows, sql_result

QUEUE_REPORTS = [
    "comment_work_queue",
    "price_work_queue",
    "price_backlog",
    "wallet_watermarks",
]


def reaction(*values):
    return dict(zip(("reaction_id", "reaction_type", "user_address"), values))


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    """Write edge-case input tables.

    Covers nulls in arrays, duplicates, ties, shared wallets, cycles, dangling references
    and boundary values.
    """
    week_ago = DEFAULT_RUN_TIME - timedelta(days=7)
    open_fields = {"active": True, "closed": False}
    resolved_fields = {
        "closed": True,
        "closed_time": at(days=1),
        "clob_token_ids": ["yes", "no"],
    }
    related_ids = {
        "event_ids": ["1", "1", None, "10", "?"],
        "tag_ids": ["9", "10", "9", None, "é"],
    }
    reactions = [
        reaction("r", "HEART", "ann"),
        reaction("r", "UP", "?"),
        reaction(None),
        None,
    ]
    return make.Folder(tmp_path_factory.mktemp("awkward") / "input").write(
        stored_markets=[
            market("m", condition_id="x", volume_num=0.0, **related_ids, **open_fields),
            market(
                "10", condition_id="x", volume_num=-0.0, **related_ids, **open_fields
            ),
            market(
                "9",
                event_ids=["10", "2"],
                category="A ",
                scraped_at=week_ago,
                **open_fields
            ),
            market(
                "won", outcome_prices='["1.0", "-0"]', category="a", **resolved_fields
            ),
            market("lost", outcome_prices='["0", "0", "1"]', **resolved_fields),
            market("void", outcome_prices='["1", "0", null]', **resolved_fields),
            market(
                "twice",
                outcome_prices='["1", "1"]',
                resolution_source="?#?",
                **resolved_fields
            ),
        ],
        stored_events=[
            event("1", comment_count=1, last_offset=3),
            *map(event, ["10", "2", "x"]),
        ],
        stored_outcomes=[
            outcome(1, "yes", prices_count=4),
            outcome(2, "no"),
            outcome(3, "far", "?"),
        ],
        stored_prices=[
            price(1, at(), 1.0),
            price(1, at(milliseconds=1), 0.0),
            price(1, at(days=9, minutes=-1), 0.25),
            price(1, at(days=9), 0.5),
            price(2, at(milliseconds=-1), 0.3),
            price(2, at(minutes=59), 0.98),
            price(2, at(days=9), 0.51),
            *(
                price(7, DEFAULT_RUN_TIME - timedelta(days=days), 0.5)
                for days in (31, 30, 0, -1)
            ),
        ],
        stored_profiles=[
            profile("ann", "w"),
            profile("Ann", "w", user_name=""),
            profile("bob"),
        ],
        stored_comments=[
            comment("root", created_at=at(days=1), reactions=reactions),
            comment("reply", "root", "Ann", created_at=at(), reactions=reactions[:1]),
            comment("dangling", "", "?", event_id="?", created_at=at()),
            comment("self", "self", "bob", created_at=at()),
            comment("below", "self"),
        ],
        stored_trades=[
            trade("b", side="SELL", shares=3.0),
            trade("a", price=0.25),
            trade("c", side="buy", ts=at(days=2)),
            trade("d", shares=0.0, ts=at(days=2, milliseconds=1)),
            trade("e", "?", asset="?", condition_id="?", ts=at(days=151)),
            trade("f", asset="?", price=0.75, ts=at(days=151)),
            trade("g", asset="far", ts=at(days=158)),
        ],
        market_feed=[
            *[
                feed_line(
                    1, {"id": "m", "outcomePrices": '["0.5", "", "1"]'}, page_limit=1
                )
            ]
            * 2,
            feed_line(2, {"id": "m", "Id": None, "": []}, run_id=2, page_limit=2),
            feed_line(3, {}, run_id=2, page_offset=5, page_limit=1),
            feed_line(
                4, {"id": "m", "outcomePrices": '["0.75"]', "slug": ""}, run_id=3
            ),
            feed_line(
                5, {"id": "n", "slug": "", "clobTokenIds": '["yes", null]'}, run_id=3
            ),
            feed_line(6, {"id": "ignored"}, run_id=3, fetch_error="timeout"),
        ],
        wallet_feed=[
            make.position_line(7, "w", size=0.1),
            make.position_line(8, "w", size=0.2),
            make.position_line(9, "w", asset="far"),
            feed_line(10, None, "w", feed="trades"),
            feed_line(11, {"new": 1}, "w", feed="orders"),
        ],
        run_log=[
            make.log_entry(1, 1, 0, "start"),
            *[make.log_entry(2, 1, 1, "complete")] * 2,
        ],
    )


@pytest.fixture(scope="module")
def results(spark, awkward, start_ahead):
    return start_ahead(lambda name: JOBS[name](spark, awkward).toArrow())


@pytest.mark.parametrize(
    "name", [job.__name__ for job in (*AUDITS, *LOOKUPS, *REPORTS)] + QUEUE_REPORTS
)
def test_job_matches_sql_definition_on_edge_cases(awkward, results, name):
    assert_results_equal(results[name].result(), sql_result(awkward, definition(name)))


def test_audits_overwrite_previous_results(spark, awkward, output_dir):
    for _ in range(2):
        audit_references(spark, awkward, output_dir)
        check_allowed_values(spark, awkward, output_dir)
    dangling_refs = rows(
        run_sql(spark, output_dir, "SELECT * FROM dangling_references")
    )
    assert {("price_outcome", "7", 4), ("comment_parent", "", 1)} < set(dangling_refs)
    violations_df = run_sql(spark, output_dir, "SELECT * FROM offending_rows")
    violations = rows(violations_df, "field", "found")
    assert violations == [("run_type", None), ("side", "buy"), ("status", None)]


def test_price_parameters(spark, awkward):
    daily_df = resample_prices(spark, awkward, fidelity_minutes=1440).filter(
        "outcome_id = 2"
    )
    assert rows(daily_df, "bucket_start") == [(at(days=-1),), (at(),), (at(days=9),)]
    assert price_lookback(spark, awkward, days=1, until=at(days=1)).count() == 3


def test_staleness_parameters(spark, awkward):
    def get_stale_market_ids(**parameters):
        return rows(stale_open_markets(spark, awkward, **parameters), "market_id")

    assert get_stale_market_ids() == [("10",), ("m",)]
    assert get_stale_market_ids(older_than_days=6.5, category="A ") == [("9",)]
    assert (
        get_stale_market_ids(closed=True)
        == get_stale_market_ids(as_of=at(days=7))
        == []
    )
