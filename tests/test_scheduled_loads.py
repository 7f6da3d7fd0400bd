"""Test jobs that load successive feed batches incrementally."""

import pytest

from oddsmill.ledger.runs import recent_runs
from oddsmill.plans.full import LOADED_TABLES, load_all
from oddsmill.plans.wallets import sync_user_wallets
from oddsmill.sources.tables import POSITIONS, PRICES, TRADES
from oddsmill.sources.warehouse import MissingTableError
from oddsmill.streaming.full import scheduled_full_load
from tests import building as make
from tests.building import (
    at,
    comment_line,
    feed_line,
    position_line,
    price_line,
    read_published_table,
    trade_line,
)
from tests.comparing import assert_results_equal, rows


def market_line(seq, market_id, **overrides):
    nested_fields = {
        "events": [{"id": "1"}],
        "tags": [{"id": market_id}],
        "outcomes": '["Yes"]',
    }
    return feed_line(
        seq,
        {
            "id": market_id,
            "clobTokenIds": f'["{market_id}"]',
            **nested_fields,
            **overrides,
        },
    )


HEART = [{"id": "r", "reactionType": "HEART", "userAddress": "ann"}]
FEED_BATCHES = [
    {
        "market": [market_line(1, "m", question="first"), feed_line(2, {})],
        "comment": [comment_line(3, "c", reactions=HEART)],
        "price": [price_line(4, "m", (60, 0.5)), price_line(5, "n", (60, 0.9))],
    },
    {
        "market": [market_line(6, "m", question="second"), market_line(7, "n")],
        "comment": [comment_line(8, "d", "c")],
        "price": [price_line(9, "m", (60, 0.1), (120, 0.6))],
    },
]


def test_scheduled_loads_match_full_loads(spark, folder, tmp_path, output_dir):
    full_load_dir = str(tmp_path / "loaded")
    for day, batch in enumerate(FEED_BATCHES):
        for feed, lines in batch.items():
            # Redeliver the first batch along with the second.
            folder.land(f"{feed}s", lines + FEED_BATCHES[0][feed])
            folder.write(**{f"{feed}_feed": lines})
        scheduled_full_load(spark, folder.path, output_dir, at(days=day))
        load_all(spark, folder.path, full_load_dir, at(days=day))
    idle_run_df = scheduled_full_load(spark, folder.path, output_dir, at(days=2))

    for table in LOADED_TABLES:
        assert_results_equal(
            read_published_table(spark, output_dir, table),
            read_published_table(spark, full_load_dir, table),
        )
    assert rows(read_published_table(spark, output_dir, PRICES), "price") == [
        (0.5,),
        (0.6,),
    ]
    run_columns = (
        "status",
        "markets_scraped",
        "comments_scraped",
        "points_stored",
        "error_count",
    )
    assert rows(idle_run_df, *run_columns) == [("completed", 0, 0, 0, 0)]
    assert rows(recent_runs(spark, output_dir), *run_columns)[1:] == rows(
        recent_runs(spark, full_load_dir), *run_columns
    )


def test_scheduled_load_requires_start_empty_when_tables_are_missing(
    spark, tmp_path, output_dir
):
    with pytest.raises(MissingTableError, match="stored_markets"):
        scheduled_full_load(spark, str(tmp_path), output_dir)
    run_df = scheduled_full_load(spark, str(tmp_path), output_dir, start_empty=True)
    assert rows(run_df, "status") == [("completed",)]


def test_sync_loads_positions_and_trades_for_new_author(spark, folder, output_dir):
    folder.write(
        stored_events=[make.event("1")],
        comment_feed=[
            comment_line(1, "c", profile={"baseAddress": "ann", "proxyWallet": "w"})
        ],
        wallet_feed=[
            position_line(2, "w"),
            trade_line(3, "w", 1),
            trade_line(4, "unknown", 1),
        ],
    )
    runs_df = sync_user_wallets(spark, folder.path, output_dir)
    assert rows(runs_df, "run_type", "users_processed") == [
        ("comments", 0),
        ("user-positions", 1),
        ("user-trades", 1),
    ]
    assert [
        rows(read_published_table(spark, output_dir, table), "seq")
        for table in (POSITIONS, TRADES)
    ] == [[(2,)], [(3,)]]
