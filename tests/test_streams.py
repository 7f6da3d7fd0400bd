"""Test streaming jobs with out-of-order records, restarts and duplicates."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from oddsmill.ledger.runs import recent_runs, run_stages
from oddsmill.plans.comments import load_comments
from oddsmill.plans.markets import load_markets
from oddsmill.plans.wallets import load_positions
from oddsmill.sources.feeds import COMMENT_FEED, MARKET_FEED, PRICE_FEED, TRADE_FEED
from oddsmill.sources.tables import OUTCOMES, PRICES, quarantine_table
from oddsmill.sources.warehouse import Commit, MissingTableError
from oddsmill.streaming.comments import stream_comments
from oddsmill.streaming.markets import stream_markets
from oddsmill.streaming.prices import stream_prices
from oddsmill.streaming.wallets import stream_positions, stream_trades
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


@pytest.fixture
def run(spark, folder, output_dir):
    """Return a helper that lands batches of feed lines and runs a stream until it has consumed them."""

    def land_and_run(stream_job, feed_name, *batches):
        landing_dir = folder.land(feed_name, *batches)
        return stream_job(
            spark, landing_dir, output_dir, seed_dir=folder.path, files_per_batch=1
        )

    return land_and_run


@pytest.fixture
def quarantined(spark, output_dir):
    return lambda feed: rows(
        read_published_table(spark, output_dir, quarantine_table(feed)), "seq", "reason"
    )


def test_late_market_record_with_lower_seq_wins_slug_conflict(
    spark, folder, run, quarantined
):
    early_batch = [
        feed_line(5, {"id": "new", "slug": "a"}),
        feed_line(
            6, {"id": "rightful", "slug": "a", "category": "later", "question": None}
        ),
        feed_line(7, {"id": "stored", "slug": "b", "category": "changed"}),
        feed_line(8, {}),
    ]
    late_batch = [
        feed_line(
            1, {"id": "rightful", "slug": "a", "category": "earlier", "bestBid": 0.5}
        ),
        feed_line(2, {"id": "other", "slug": "b"}),
    ]
    folder.write(
        stored_markets=[make.market("stored", category="kept")],
        market_feed=early_batch + late_batch,
    )
    run_stream = partial(run, stream_markets, "markets")

    assert rows(run_stream(early_batch), "market_id", "slug") == [
        ("new", "a"),
        ("stored", "b"),
    ]
    markets_df = run_stream(late_batch)
    assert rows(markets_df, "market_id", "slug", "category", "best_bid") == [
        ("other", "b", None, None),
        ("rightful", "a", "later", 0.5),
        ("stored", None, "kept", None),
    ]
    assert_results_equal(
        run_stream(early_batch + late_batch),
        load_markets(spark, folder.path).select(*markets_df.columns),
    )
    assert quarantined(MARKET_FEED) == [
        (5, "slug_taken"),
        (7, "slug_taken"),
        (8, "missing_id"),
    ]


def test_replies_are_deferred_until_parent_arrives_and_quarantined_with_it(
    spark, folder, run, quarantined
):
    def make_profile(address):
        return {"baseAddress": address, "proxyWallet": "contested"}

    edit = comment_line(9, "s", body="edit")
    reply_batch = [comment_line(5, "c", "b"), comment_line(6, "b", "a"), edit]
    parent_batch = [
        comment_line(4, "a", profile=make_profile("second")),
        comment_line(3, "s", reactionCount=2),
    ]
    wallet_owner_batch = [comment_line(1, "z", profile=make_profile("first")), edit]
    folder.write(
        stored_events=[make.event("1")],
        stored_comments=[make.comment("s")],
        comment_feed=reply_batch + parent_batch + wallet_owner_batch,
    )
    run_stream = partial(run, stream_comments, "comments")

    assert rows(run_stream(reply_batch), "comment_id") == [("s",)]
    assert rows(run_stream(parent_batch), "comment_id") == list(zip("abcs"))
    assert quarantined(COMMENT_FEED) == []
    comments_df = run_stream(wallet_owner_batch)
    assert rows(comments_df, "comment_id", "body", "reaction_count") == [
        ("s", "edit", 2),
        ("z", "text", 0),
    ]
    assert quarantined(COMMENT_FEED) == [
        (4, "wallet_taken"),
        (5, "orphan"),
        (6, "orphan"),
    ]
    assert_results_equal(
        comments_df, load_comments(spark, folder.path).select(*comments_df.columns)
    )


def test_prices_are_deduplicated_by_seq_and_replay_is_idempotent(
    spark, folder, output_dir, run, quarantined
):
    t = at().timestamp()
    folder.write(
        stored_outcomes=[make.outcome(1, "a")], stored_prices=[make.price(1, at(), 0.4)]
    )
    original_publish = Commit.publish

    def publish_and_crash(commit):
        original_publish(commit)
        raise ConnectionError

    first_batch = [
        price_line(5, "a", (t, 0.5), (t + 1, 0.5), (t + 2, 0.5)),
        feed_line(6, {}, "a"),
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Commit, "publish", publish_and_crash)
        run(stream_prices, "prices", first_batch)
    inserted_df = run(
        stream_prices, "prices", [price_line(1, "a", (t, 0.1), (t + 1, 0.1))]
    )

    assert rows(inserted_df) == [(1, at(seconds=1), 0.1), (1, at(seconds=2), 0.5)]
    assert read_published_table(spark, output_dir, PRICES).count() == 3
    assert rows(read_published_table(spark, output_dir, OUTCOMES), "prices_count") == [
        (3,)
    ]
    assert quarantined(PRICE_FEED) == [(6, "no_history")]
    columns = "status", "progress_notes", "items_done", "items_total"
    assert rows(run_stages(spark, output_dir), *columns) == [
        ("completed", 4, 0, 1),
        ("failed", 1, 0, 1),
    ]
    assert (
        rows(recent_runs(spark, output_dir), "run_type", "error_count")
        == [("price-history", 1)] * 2
    )


def test_late_poll_failure_falls_back_to_previous_poll(folder, run):
    folder.write(stored_profiles=[make.profile(wallet, wallet) for wallet in "abcd"])
    run_stream = partial(run, stream_positions, "positions")
    first_batch = [
        position_line(seq, wallet, 2) for seq, wallet in enumerate("abcd", 10)
    ]
    second_batch = [position_line(1, "a", 1), position_line(14, "a", 2), first_batch[0]]
    assert rows(run_stream(first_batch, second_batch), "seq") == list(
        zip(range(10, 15))
    )

    final_batch = [
        position_line(15, "a", 2, size=None),
        position_line(16, "b", 2, size=None),
        feed_line(17, None, "c", run_id=3),
    ]
    assert rows(run_stream(final_batch), "proxy_wallet", "seq") == [("a", 1), ("d", 13)]


def test_failed_streamed_poll_falls_back_to_batch_loaded_positions(
    spark, folder, output_dir, run
):
    folder.write(
        stored_profiles=[make.profile("ann", "w")],
        wallet_feed=[position_line(5, "w", 2)],
    )
    load_positions(spark, folder.path, output_dir)
    run_stream = partial(run, stream_positions, "positions")
    assert rows(
        run_stream([position_line(1, "w", 1), position_line(6, "w", 3)]), "seq"
    ) == [(6,)]
    assert rows(run_stream([position_line(7, "w", 3, size=None)]), "seq") == [(5,)]


def test_trade_watermarks_are_fixed_at_stream_start(folder, run, quarantined):
    folder.write(
        stored_profiles=[make.profile("ann", "w")],
        stored_trades=[make.trade("stored", ts=at(hours=10))],
    )
    run_stream = partial(run, stream_trades, "trades")
    run_stream(
        [
            trade_line(5, "w", 20),
            trade_line(6, "w", 10),
            trade_line(7, "w", 19, side="MERGE"),
        ]
    )
    next_batch = [
        trade_line(8, "w", 11),
        trade_line(1, "w", 21, transactionHash="h5"),
        trade_line(2, "w", 22, transactionHash="stored"),
    ]
    inserted_df = run_stream(next_batch, next_batch)
    assert rows(inserted_df, "transaction_hash", "ts") == [
        ("h5", at(hours=21)),
        ("h8", at(hours=11)),
    ]
    assert quarantined(TRADE_FEED) == [(7, "bad_side")]


def state_files(output_dir, table_name):
    return Path(output_dir, "tables", table_name).rglob("*.parquet")


def test_market_stream_preserves_interleaved_batch_load(spark, folder, output_dir, run):
    run_stream = partial(run, stream_markets, "markets")
    run_stream([feed_line(10, {"id": "s", "question": "old"})])
    loaded_lines = [
        feed_line(11, {"id": "s", "question": "new"}),
        feed_line(12, {"id": "n", "slug": "theirs"}),
    ]
    load_markets(spark, folder.write(market_feed=loaded_lines), output_dir)

    next_batch = [
        feed_line(20, {"id": "s", "category": "c", "slug": "contested"}),
        feed_line(21, {"id": "n", "endDate": "soon"}),
        feed_line(22, {"id": "thief", "slug": "theirs"}),
        feed_line(9, {"id": "s", "question": "older"}),
    ]
    columns = "market_id", "question", "category"
    assert rows(run_stream(next_batch), *columns) == [
        ("n", None, None),
        ("s", "new", "c"),
    ]
    recomputed_df = run_stream(
        [feed_line(15, {"id": "x", "slug": "contested"}), *next_batch]
    )
    assert rows(recomputed_df, *columns) == [
        ("n", None, None),
        ("s", "new", None),
        ("x", None, None),
    ]


def test_comment_stream_preserves_interleaved_batch_load(
    spark, folder, output_dir, run
):
    folder.write(stored_events=[make.event("1")])
    run_stream = partial(run, stream_comments, "comments")
    pending_lines = [
        comment_line(1, "w", "parent", body="first"),
        comment_line(2, "w", body="edited"),
    ]
    run_stream([*pending_lines, comment_line(10, "s", body="old", reactionCount=1)])
    loaded_lines = [
        comment_line(11, "s", reactionCount=7),
        comment_line(12, "n", body="loaded"),
    ]
    load_comments(spark, folder.write(comment_feed=loaded_lines), output_dir)

    # A micro-batch must not read earlier records unless it invalidates a previous result.
    make.corrupt_parquet_files(state_files(output_dir, "streamed_comments"))
    next_batch = [
        comment_line(20, "s", body="new"),
        comment_line(21, "n", body=None),
        comment_line(22, "parent"),
    ]
    assert rows(
        run_stream(next_batch),
        "comment_id",
        "parent_comment_id",
        "body",
        "reaction_count",
    ) == [
        ("n", None, "loaded", 0),
        ("parent", None, "text", 0),
        ("s", None, "new", 7),
        ("w", "parent", "edited", 0),
    ]


def test_position_stream_preserves_newer_poll_from_interleaved_batch_load(
    spark, folder, output_dir, run
):
    folder.write(
        stored_profiles=[make.profile("ann", "w")],
        wallet_feed=[position_line(5, "w", 3)],
    )
    run_stream = partial(run, stream_positions, "positions")
    run_stream([position_line(1, "w", 1)])
    load_positions(spark, folder.path, output_dir)
    make.corrupt_parquet_files(state_files(output_dir, "streamed_positions"))
    assert rows(run_stream([position_line(2, "w", 2)]), "seq") == [(5,)]


def test_market_micro_batch_does_not_read_earlier_records(output_dir, run):
    run(
        stream_markets,
        "markets",
        [feed_line(1, {"id": "m", "question": "q", "slug": "s"})],
    )
    make.corrupt_parquet_files(state_files(output_dir, "streamed_markets"))
    markets_df = run(
        stream_markets,
        "markets",
        [feed_line(2, {"id": "m", "category": "c", "slug": "s"})],
    )
    assert rows(markets_df, "question", "category") == [("q", "c")]


def test_missing_table_raises_before_any_file_is_consumed(
    spark, folder, tmp_path, output_dir
):
    folder.write(
        stored_outcomes=[make.outcome(1, "a")],
        price_feed=[price_line(1, "a", (60, 0.5))],
    )
    landing_dir = str(tmp_path / "landing")
    PRICE_FEED.land(PRICE_FEED.read(spark, folder.path), landing_dir)
    with pytest.raises(MissingTableError, match="stored_outcomes"):
        stream_prices(spark, landing_dir, output_dir)
    assert (
        stream_prices(spark, landing_dir, output_dir, seed_dir=folder.path).count() == 1
    )
