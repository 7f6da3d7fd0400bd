import pytest

from oddsmill.ledger.migration import MIGRATED_LEDGER, MigrationError, migrate_ledger
from oddsmill.ledger.runs import run_ledger, run_progress, run_summary
from oddsmill.streaming.ledger import stream_run_ledger
from tests.building import log_entry, read_published_table
from tests.comparing import assert_results_equal, rows

LOG = [
    log_entry(2, 1, 0, "start", run_type="second start"),
    log_entry(1, 1, 0, "start", run_type="all"),
    log_entry(
        4, 1, 1, "counters", counters={"markets_scraped": 5, "users_processed": 2}
    ),
    log_entry(3, 1, 2, "counters", counters={"markets_scraped": 4}),
    log_entry(5, 1, 3, "error", message="other"),
    log_entry(6, 1, 4, "error", stage="price-history", message="price"),
    log_entry(7, 1, 5, "error", stage="markets", message="market"),
    log_entry(8, 1, 5, "error", stage="markets", counters={"markets_scraped": 99}),
    log_entry(9, 1, 1, "complete", status="failed"),
    log_entry(10, 1, 1.5, "complete", status="completed"),
    log_entry(11, 2, 9, "start", run_type="markets"),
    log_entry(12, 3, 9, "start"),
    log_entry(13, 3, 8, "complete"),
    log_entry(14, 4, 9, "complete", status="never started"),
    log_entry(6, 1, 4, "error", stage="price-history", message="price"),
]


def test_entries_are_aggregated_by_event_time_not_arrival_order(spark, folder):
    ledger_df = run_ledger(spark, folder.write(run_log=LOG))
    assert rows(ledger_df, "run_id", "run_type", "status", "duration_ms") == [
        (1, "all", "completed", 1500),
        (2, "markets", "running", None),
        (3, None, None, -1000),
    ]
    aggregate_columns = ("markets_scraped", "users_processed", "errors", "error_count")
    assert rows(ledger_df, "run_id", *aggregate_columns) == [
        (1, 4, 2, "market\nprice\nother", 3),
        (2, 0, 0, None, 0),
        (3, 0, 0, None, 0),
    ]
    assert_results_equal(
        run_summary(spark, folder.path, 1), ledger_df.filter("run_id = 1")
    )


def test_streaming_ledger_matches_batch_ledger(spark, folder, output_dir):
    reversed_log = LOG[::-1]
    stream_run_ledger(spark, folder.land("run_log", reversed_log[:3]), output_dir)
    assert stream_run_ledger(spark, folder.path, output_dir).isEmpty()
    folder.land("run_log", reversed_log[3:-2], reversed_log[-2:])
    streamed_df = stream_run_ledger(spark, folder.path, output_dir, files_per_batch=1)
    assert_results_equal(
        streamed_df, run_ledger(spark, folder.write(run_log=LOG)).drop("errors")
    )


def test_progress_is_measured_from_stage_start(spark, folder):
    folder.write(
        run_log=[
            log_entry(1, 1, 0, "progress", items_done=1),
            log_entry(2, 1, 0, "start"),
            log_entry(3, 1, 0, "progress", items_done=1, items_total=0),
            log_entry(4, 1, 2.5, "progress", items_done=5, items_total=20),
            log_entry(5, 1, 10, "counters"),
            *[log_entry(6, 1, 12, "progress", items_done=0, items_total=20)] * 2,
            log_entry(7, 1, 14, "progress", items_done=8),
        ]
    )
    assert rows(run_progress(spark, folder.path).drop("run_id", "stage")) == [
        (3, 0.0, None, None, None),
        (4, 2.5, 2.0, 25.0, 7.5),
        (6, 2.0, 0.0, 0.0, 0.0),
        (7, 4.0, 2.0, None, None),
    ]


def test_migration_backfills_new_counters_and_rejects_duplicate_runs(
    spark, folder, tmp_path
):
    ledger_df = run_ledger(spark, folder.write(run_log=LOG))
    old_dir, new_dir, overlap_dir, output_dir, failed_dir = (
        str(tmp_path / name) for name in "abcde"
    )
    ledger_df.filter("run_id = 1").drop("users_processed").write.parquet(old_dir)
    ledger_df.filter("run_id > 1").write.parquet(new_dir)
    ledger_df.write.parquet(overlap_dir)

    for _ in range(2):
        migrated_df = migrate_ledger(spark, old_dir, new_dir, output_dir)
        assert rows(
            migrated_df, "run_id", "layout", "markets_scraped", "users_processed"
        ) == [
            (1, "old", 4, 0),
            (2, "new", 0, 0),
            (3, "new", 0, 0),
        ]
    with pytest.raises(MigrationError):
        migrate_ledger(spark, old_dir, overlap_dir, failed_dir)
    assert read_published_table(spark, failed_dir, MIGRATED_LEDGER).isEmpty()
