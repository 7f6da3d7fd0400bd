from dataclasses import replace

import pytest

from oddsmill.cli import build_parser, main
from oddsmill.jobs import JOBS
from oddsmill.ledger.recorder import recorded_run
from oddsmill.ledger.runs import recent_runs, run_errors, run_progress, run_stages
from oddsmill.plans import full
from oddsmill.plans.runner import run_load
from oddsmill.plans.snapshots import capture_price_snapshots
from oddsmill.sources.tables import COMMENTS, MARKETS
from oddsmill.sources.warehouse import MissingTableError
from tests.building import (
    Folder,
    at,
    comment_line,
    feed_line,
    price_line,
    read_published_table,
)
from tests.comparing import assert_results_equal, rows

RUN_TIME = at(days=30)


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory):
    payload = {
        "id": "m",
        "events": [{"id": "1"}],
        "clobTokenIds": '["a"]',
        "outcomes": '["Yes"]',
    }
    return Folder(tmp_path_factory.mktemp("full") / "input").write(
        market_feed=[
            feed_line(7, payload),
            feed_line(8, {}),
            feed_line(9, fetch_error="timeout"),
        ],
        comment_feed=[comment_line(4, "c"), comment_line(5, "orphan", "nowhere")],
        price_feed=[price_line(1, "a", (60, 0.5), (120, 0.6)), feed_line(2, {}, "a")],
    )


@pytest.fixture(scope="module")
def undisturbed(spark, input_dir, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("undisturbed")
    options = [
        "--output-dir",
        str(run_dir),
        "--run-time",
        RUN_TIME.isoformat(),
        "--snapshots",
    ]
    options += ["--note-seconds", "3600"]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("oddsmill.cli.build_session", lambda _name: spark)
        main(["load-all", input_dir, *options, "--save", str(run_dir / "record")])
    return str(run_dir)


def test_downstream_stages_read_first_stage_output(spark, undisturbed):
    summary_df = spark.read.parquet(f"{undisturbed}/record").drop("duration_ms")
    assert rows(summary_df) == [("all", "completed", 1, 1, 1, 1, 2, 3)]
    assert rows(recent_runs(spark, undisturbed), "snapshots_taken") == [(1,)]
    error_stages = rows(run_errors(spark, undisturbed), "error_number", "stage")
    assert error_stages == [(1, "markets"), (2, "markets"), (3, "price-history")]


def test_every_stage_logs_progress(spark, undisturbed):
    assert run_progress(spark, undisturbed).count() == 8
    assert rows(
        run_stages(spark, undisturbed), "stage", "items_done", "items_total"
    ) == [
        ("comments", 1, None),
        ("markets", 1, None),
        ("price-history", 1, 1),
        ("prices", 1, None),
    ]


def test_restart_matches_uninterrupted_run(spark, input_dir, undisturbed, output_dir):
    markets_stage, comments_stage, prices_stage = full.STAGES

    def apply_then_fail(*args):
        comments_stage.apply(*args)
        raise ConnectionError("the store went away")

    with pytest.raises(ConnectionError):
        stages = [
            markets_stage,
            replace(comments_stage, apply=apply_then_fail),
            prices_stage,
        ]
        run_load(spark, "all", stages, input_dir, output_dir, RUN_TIME)
    assert read_published_table(spark, output_dir, MARKETS).count() == 1
    assert read_published_table(spark, output_dir, COMMENTS).isEmpty()

    counts_df = full.restart_full_load(spark, input_dir, output_dir)
    assert {("markets", 0, 1), ("comments", 0, 1), ("prices", 0, 2)} < set(
        rows(counts_df)
    )
    for table in full.LOADED_TABLES:
        assert_results_equal(
            read_published_table(spark, output_dir, table),
            read_published_table(spark, undisturbed, table),
        )
    columns = ("recency", "status", "markets_scraped", "error_count")
    runs = rows(recent_runs(spark, output_dir), *columns)
    assert runs == [(1, "completed", 1, 3), (2, "failed", 1, 3)]
    errors = rows(run_errors(spark, output_dir), "stage", "message")
    assert ("comments", "ConnectionError: the store went away") in errors


def test_abandoned_run_is_marked_failed_by_next_run_of_same_type(spark, output_dir):
    abandoned = [
        recorded_run(spark, output_dir, run_type, RUN_TIME)
        for run_type in ("all", "markets")
    ]
    for run in abandoned:
        run.__enter__()
    with recorded_run(spark, output_dir, "all", RUN_TIME):
        pass
    assert rows(recent_runs(spark, output_dir), "recency", "run_type", "status") == [
        (1, "all", "completed"),
        (2, "markets", "running"),
        (3, "all", "failed"),
    ]


def test_restart_without_previous_load_raises(spark, input_dir, output_dir):
    with pytest.raises(ValueError, match="no full load"):
        full.restart_full_load(spark, input_dir, output_dir)


def test_missing_feed_fails_run(spark, tmp_path, output_dir):
    with pytest.raises(
        FileNotFoundError, match="neither market_feed.parquet nor markets"
    ):
        full.load_all(spark, str(tmp_path / "typo"), output_dir)
    assert rows(recent_runs(spark, output_dir), "status") == [("failed",)]


def test_missing_table_fails_run(spark, tmp_path, output_dir):
    with pytest.raises(MissingTableError, match="stored_markets"):
        capture_price_snapshots(spark, str(tmp_path / "typo"), output_dir)
    assert rows(recent_runs(spark, output_dir), "status", "error_count") == [
        ("failed", 1)
    ]


def test_job_parameters_become_command_line_options():
    argv = ["stale-open-markets", "in", "--no-active", "--older-than-days", "1.5"]
    options = build_parser().parse_args(argv)
    assert options.job is JOBS["stale_open_markets"]
    assert (options.data_dir, options.active, options.older_than_days) == (
        "in",
        False,
        1.5,
    )
    assert options.category is None and options.as_of > at(days=200)
