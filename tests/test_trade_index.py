"""Trade jobs join against the trade index without scanning the stored trades."""

import re
from pathlib import Path

import pytest

from oddsmill.ledger.runs import recent_runs
from oddsmill.plans.wallets import backfill_trade_fills, load_trades
from oddsmill.reports.fetching import wallet_watermarks
from oddsmill.sources import buckets
from oddsmill.sources.compaction import compact_tables
from oddsmill.sources.tables import TRADES
from oddsmill.sources.trade_index import (
    is_indexed,
    aggregate_wallet_totals,
    read_wallet_totals,
)
from oddsmill.sources.warehouse import Commit, Warehouse
from oddsmill.streaming.wallets import stream_trades
from tests.building import at, profile, corrupt_parquet_files, trade, trade_line
from tests.comparing import rows
from tests.conftest import recorded_plans


@pytest.fixture
def deliver(spark, folder, output_dir):
    """Run a batch or streaming job on feed lines and return the (hash, asset) pairs written."""
    folder.write(
        stored_profiles=[profile("ann", "w"), profile("bob", "v")],
        stored_trades=[trade("stored", ts=at(hours=10))],
    )
    warehouse = Warehouse(spark, output_dir)

    def run_job(job, *lines):
        version = warehouse.snapshot().version
        if job is stream_trades:
            folder.land("trades", lines)
        source = folder.write(wallet_feed=lines)
        job(spark, source, output_dir)
        return rows(
            warehouse.snapshot().written_after(version, TRADES),
            "transaction_hash",
            "asset",
        )

    return run_job


def assert_index_totals_match_trades(spark, output_dir):
    snapshot = Warehouse(spark, output_dir).snapshot()
    actual = read_wallet_totals(snapshot)
    expected = aggregate_wallet_totals(snapshot.read(TRADES))
    assert is_indexed(snapshot)
    assert rows(actual.filter("trades > 0")) == rows(expected)


def test_incremental_jobs_do_not_scan_stored_trades_or_shuffle_index(
    spark, folder, output_dir, deliver, like_a_cluster
):
    def corrupt_trade_files():
        trade_files = Path(output_dir, "tables", "trades").rglob("*.parquet")
        corrupt_parquet_files(
            [Path(folder.path, "stored_trades.parquet"), *trade_files]
        )

    assert deliver(load_trades, trade_line(1, "w", 20), trade_line(2, "w", 10)) == [
        ("h1", "yes")
    ]
    same_hash = {"transactionHash": "h1"}
    job_inputs = [
        (
            backfill_trade_fills,
            [
                trade_line(3, "w", 30, asset="no", **same_hash),
                trade_line(4, "w", 5, **same_hash),
            ],
        ),
        (
            stream_trades,
            [
                trade_line(5, "w", 30),
                trade_line(6, "v", 7),
                trade_line(7, "v", 99, **same_hash),
            ],
        ),
        (
            load_trades,
            [
                trade_line(8, "v", 9, transactionHash="stored"),
                trade_line(9, "v", 8),
                trade_line(10, "v", 7),
            ],
        ),
    ]
    for (job, lines), expected in zip(
        job_inputs, [("h1", "no"), ("h6", "yes"), ("h9", "yes")]
    ):
        corrupt_trade_files()
        with recorded_plans() as plans:
            assert deliver(job, *lines) == [expected]
        (plan,) = (plan for plan in plans if "oddsmill_buckets" in plan)
        above_scan, scan = re.split(
            "FileScan parquet spark_catalog.default.oddsmill_buckets", plan
        )
        assert "Exchange" not in above_scan.rpartition("ShuffledHashJoin")[2]
        assert "Bucketed: true" in scan.partition("\n")[0]

    corrupt_trade_files()
    assert rows(
        wallet_watermarks(spark, output_dir), "proxy_wallet", "trades", "last_ts"
    ) == [
        ("v", 2, at(hours=8)),
        ("w", 3, at(hours=30)),
    ]
    assert not spark.sql("SHOW TABLES LIKE 'oddsmill_buckets*'").count()


def test_superseded_trade_is_subtracted_from_wallet_totals(spark, output_dir, deliver):
    deliver(
        stream_trades,
        trade_line(7, "w", 20),
        trade_line(8, "w", 30),
        trade_line(9, "v", 40),
    )
    assert rows(
        recent_runs(spark, output_dir), "users_processed", "trades_scraped"
    ) == [(2, 3)]
    earlier = [
        trade_line(seq, "w", 14 + seq, transactionHash=f"h{7 + seq}") for seq in (1, 2)
    ]
    assert deliver(stream_trades, *earlier) == [("h8", "yes"), ("h9", "yes")]
    assert deliver(stream_trades, trade_line(5, "v", 50, transactionHash="h9")) == []
    assert rows(
        wallet_watermarks(spark, output_dir), "proxy_wallet", "trades", "last_hash"
    ) == [
        ("v", 0, None),
        ("w", 4, "h7"),
    ]


def test_index_stays_consistent_after_failed_commit_rebucketing_and_compaction(
    spark, output_dir, deliver, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 2)
    deliver(backfill_trade_fills, trade_line(0, "w", 1))
    lines = [trade_line(seq, "wv"[seq % 2], seq) for seq in range(12)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Commit, "publish", lambda commit: 1 / 0)
        deliver(backfill_trade_fills, *lines)
    assert len(deliver(backfill_trade_fills, *lines)) == 11

    compact_tables(spark, output_dir, min_folders=2)
    index_meta = Warehouse(spark, output_dir).snapshot().marks["trade-index"]
    assert (index_meta["buckets"], len(index_meta["loads"]), index_meta["size"]) == (
        16,
        1,
        13,
    )
    assert deliver(backfill_trade_fills, *lines) == []
    assert_index_totals_match_trades(spark, output_dir)
