"""Test the hourly volume stream, which keeps transactions and totals in streaming state."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.sources.warehouse import Commit
from oddsmill.streaming.volume import (
    HOURLY_VOLUME,
    UNDATED_TRADES,
    VOLUME_STREAM,
    stream_hourly_volume,
)
from tests.building import at, read_published_table, corrupt_parquet_files, trade_line
from tests.comparing import rows


@pytest.fixture
def stream(spark, folder, output_dir):
    return lambda *batches: stream_hourly_volume(
        spark, folder.land("trades", *batches), output_dir, files_per_batch=1
    )


def test_lower_seq_duplicate_reassigns_volume_after_crash_recovery(
    spark, output_dir, stream, monkeypatch
):
    original_publish = Commit.publish

    def publish_and_crash(commit):
        original_publish(commit)
        raise ConnectionError

    first_batch = [
        trade_line(5, "w", 1),
        trade_line(6, "w", 2, size=1e30),
        trade_line(7, "w", 2.5, side=None, size=0.2),
        trade_line(0, "w", 2, transactionHash="h7", timestamp=10**15),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Commit, "publish", publish_and_crash)
        stream(first_batch)
    assert rows(
        read_published_table(spark, output_dir, HOURLY_VOLUME), "trades", "buy_value"
    ) == [(1, 0.5), (2, 5e29)]

    late_trades = [
        trade_line(seq - 4, "w", 3, size=4, transactionHash=f"h{seq}") for seq in (5, 6)
    ]
    assert rows(
        stream([*late_trades, *first_batch, trade_line(8, "w", 3, price=None)])
    ) == [
        ("x", at(hours=2), 1, 0.1, 0.0),
        ("x", at(hours=3), 2, 4.0, 4.0),
    ]
    assert rows(read_published_table(spark, output_dir, UNDATED_TRADES)) == [
        (0, 10**15, "h7")
    ]


def test_batch_updates_only_affected_state_regardless_of_history_size(
    spark, folder, output_dir, stream
):
    def build_trades(start_seq, count):
        return [
            trade_line(seq, "w", seq % 10)
            for seq in range(start_seq, start_seq + count)
        ]

    stream(build_trades(1000, 1000), build_trades(2000, 9000))
    corrupt_parquet_files(Path(output_dir, "tables").rglob("*.parquet"))
    folder.land(
        "trades",
        [*build_trades(1, 999), trade_line(0, "w", 9, transactionHash="h5000")],
    )
    snapshot = VOLUME_STREAM.run(
        spark, folder.path, output_dir, None, DEFAULT_RUN_TIME, 1, None
    ).now

    totals = rows(snapshot.written_after(2, HOURLY_VOLUME), "hour_start", "trades")
    assert [trade_count for _, trade_count in totals] == [1098, *[1100] * 8, 1101]
    entries = (
        json.loads(file.read_text())
        for file in sorted(Path(output_dir).rglob("progress-*.json"))
    )
    metrics = "items_done", "state_rows", "state_rows_updated"
    assert [
        tuple(map(entry.get, metrics)) for entry in entries if "batch_ms" in entry
    ] == [
        (1000, 1010, 1010),
        (10_000, 10_010, 9010),
        (999, 11_009, 1010),
    ]
