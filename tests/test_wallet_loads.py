import pytest

from oddsmill.audits.wallets import missed_trades, wallet_poll_report
from oddsmill.ledger.runs import recent_runs
from oddsmill.plans.wallets import backfill_trade_fills, load_positions, load_trades
from oddsmill.reports.positions import position_changes, wallet_portfolios
from oddsmill.sources.feeds import POSITION_FEED, TRADE_FEED
from oddsmill.sources.tables import quarantine_table
from tests.building import (
    ABSENT,
    at,
    feed_line,
    position_line,
    profile,
    read_published_table,
    trade,
    trade_line,
)
from tests.comparing import rows

POSITION_QUARANTINE = quarantine_table(POSITION_FEED)
TRADE_QUARANTINE = quarantine_table(TRADE_FEED)


def user_profiles(*wallets):
    return [
        profile("no wallet"),
        *(profile(f"owner of {wallet}", wallet) for wallet in wallets),
    ]


def test_latest_successful_poll_replaces_all_wallet_positions(
    spark, folder, output_dir
):
    wallets = ["changed", "emptied", "failed", "late", "unpolled"]
    first_polls = [
        position_line(seq, key, 2) for seq, key in enumerate([*wallets, "unknown"])
    ]
    folder.write(stored_profiles=user_profiles(*wallets), wallet_feed=first_polls)
    assert load_positions(spark, folder.path, output_dir).count() == 5

    folder.write(
        wallet_feed=[
            position_line(10, "changed", 3, asset="no", size=0, icon=""),
            position_line(11, "changed", 3, redeemable=True),
            position_line(12, "changed", 3, mergeable=True),
            position_line(13, "changed", 3, size=-1),
            position_line(14, "changed", 3, proxyWallet="late"),
            feed_line(15, None, "emptied", run_id=3, feed="positions"),
            position_line(16, "failed", 3),
            position_line(17, "failed", 3, title=ABSENT),
            position_line(18, "late", 1),
        ]
    )
    positions = load_positions(spark, folder.path, output_dir)
    assert rows(positions, "proxy_wallet", "seq", "icon") == [
        ("changed", 10, None),
        ("failed", 2, None),
        ("late", 3, None),
        ("unpolled", 4, None),
    ]
    assert rows(
        read_published_table(spark, output_dir, POSITION_QUARANTINE), "seq", "reason"
    ) == [
        (14, "other_wallet"),
        (16, "failed_poll"),
        (17, "missing_key"),
    ]
    run_columns = ("users_processed", "positions_scraped", "error_count")
    assert rows(recent_runs(spark, output_dir, limit=1), *run_columns) == [(2, 1, 1)]
    assert wallet_portfolios(spark, output_dir).count() == 4


def test_keeps_top_500_positions_by_value_per_wallet(spark, folder):
    high_value = [position_line(seq, "w", currentValue=9) for seq in range(499)]
    tied = [
        position_line(500 + n, "w", asset=asset)
        for n, asset in enumerate(["9", "10", "10"])
    ]
    folder.write(stored_profiles=user_profiles("w"), wallet_feed=tied + high_value)
    assert rows(load_positions(spark, folder.path), "seq") == list(
        zip([*range(499), 501])
    )


def test_position_changes_compare_consecutive_successful_polls(spark, folder):
    folder.write(
        stored_profiles=user_profiles("w"),
        wallet_feed=[
            position_line(1, "w", 1, asset="same", size=0.3),
            position_line(2, "w", 1, asset="grows"),
            feed_line(3, None, "w", run_id=2, feed="positions", fetch_error="timeout"),
            position_line(4, "w", 3, asset="same", size=0.1),
            position_line(5, "w", 3, asset="same", size=0.2),
            position_line(6, "w", 3, asset="grows", size=2),
            feed_line(7, None, "w", run_id=4, feed="positions"),
            position_line(8, "w", 5, asset="grows"),
        ],
    )
    assert rows(position_changes(spark, folder.path).drop("proxy_wallet")) == [
        (3, "grows", "resized", 1.0, 2.0),
        (4, "grows", "closed", 2.0, None),
        (4, "same", "closed", 0.3, None),
        (5, "grows", "opened", None, 1.0),
    ]


@pytest.fixture
def trade_polls(folder):
    return folder.write(
        stored_profiles=user_profiles("paged", "bad", "short"),
        stored_trades=[trade("stored", "paged", ts=at(hours=10))],
        wallet_feed=[
            trade_line(1, "paged", 20, page=0, limit=2),
            trade_line(
                2, "paged", 19, page=0, limit=2, transactionHash="h1", asset="no"
            ),
            trade_line(3, "paged", 11, page=6, limit=2),
            trade_line(4, "paged", 10, page=6, limit=2),
            trade_line(5, "paged", 9, page=6, limit=2, side="MERGE"),
            trade_line(6, "paged", 15, page=8, limit=2),
            trade_line(7, "paged", 14, page=8, limit=2, size="n/a"),
            trade_line(8, "bad", 2),
            trade_line(9, "bad", 1, proxyWallet="unknown"),
            *[trade_line(10, "short", 3, limit=3, icon="")] * 2,
            trade_line(11, "short", 2, limit=3, transactionHash="stored"),
            trade_line(12, "short", 1, page=3, limit=3),
            trade_line(13, "unknown", 1),
        ],
    )


def test_stops_at_old_or_short_pages_and_fails_polls_atomically(
    spark, trade_polls, output_dir
):
    trades = load_trades(spark, trade_polls, output_dir)
    assert rows(
        trades, "transaction_hash", "proxy_wallet", "asset", "icon", "is_new"
    ) == [
        ("h1", "paged", "yes", None, True),
        ("h10", "short", "yes", None, True),
        ("h3", "paged", "yes", None, True),
        ("stored", "paged", "yes", None, False),
    ]
    quarantined = read_published_table(spark, output_dir, TRADE_QUARANTINE)
    assert rows(quarantined, "seq", "reason") == [
        (8, "failed_poll"),
        (9, "unknown_trader"),
    ]
    run_columns = ("status", "users_processed", "trades_scraped", "error_count")
    assert rows(recent_runs(spark, output_dir), *run_columns) == [
        ("completed", 2, 3, 1)
    ]


def test_audits_report_why_trades_were_skipped(spark, trade_polls):
    assert rows(missed_trades(spark, trade_polls), "seq", "reason") == [
        (4, "not_newer"),
        (6, "behind_stop"),
        (8, "failed_poll"),
        (12, "behind_stop"),
    ]
    assert rows(wallet_poll_report(spark, trade_polls).drop("feed", "run_id")) == [
        ("bad", "failed", 2, 0),
        ("paged", "processed", 7, 2),
        ("short", "processed", 3, 1),
        ("unknown", "unknown_wallet", 1, 0),
    ]


def test_backfill_recovers_late_trades_and_extra_fills_idempotently(
    spark, trade_polls, output_dir
):
    load_trades(spark, trade_polls, output_dir)
    fills = backfill_trade_fills(spark, trade_polls, output_dir)
    assert rows(fills.filter("is_new"), "transaction_hash", "asset") == [
        ("h1", "no"),
        *((tx_hash, "yes") for tx_hash in ("h12", "h4", "h6", "h8")),
    ]
    rerun_fills = backfill_trade_fills(
        spark, trade_polls, output_dir, run_time=at(days=200)
    )
    assert rows(rerun_fills, "is_new") == [(False,)] * 9


def test_timestamp_in_wrong_unit_does_not_fail_poll(spark, folder, output_dir):
    timestamps = [int(at().timestamp()) * scale for scale in (1, 10**3, 10**6)]
    feed = [trade_line(seq, "w", 0, timestamp=ts) for seq, ts in enumerate(timestamps)]
    trades = load_trades(
        spark,
        folder.write(stored_profiles=user_profiles("w"), wallet_feed=feed),
        output_dir,
    )
    assert rows(trades.selectExpr("unix_seconds(ts)")) == list(zip(timestamps[:2]))
    assert rows(
        read_published_table(spark, output_dir, TRADE_QUARANTINE), "seq", "reason"
    ) == [(2, "bad_time")]
