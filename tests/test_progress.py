"""Progress notes that are taken while a load is still running."""

import json
import time
from pathlib import Path

import pytest

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.ledger.progress import screened
from oddsmill.ledger.runs import run_progress
from oddsmill.plans.comments import load_comments
from oddsmill.plans.markets import load_markets
from oddsmill.plans.runner import Stage, run_stage
from oddsmill.plans.wallets import load_positions, load_trades
from tests.comparing import rows


def read_progress_files(output_dir):
    return [
        json.loads(file.read_text())
        for file in sorted(Path(output_dir).rglob("progress-*.json"))
    ]


def test_notes_follow_finished_tasks_and_can_be_read_during_the_stage(
    spark, folder, output_dir
):
    seen_meanwhile = []

    def apply(_commit, _lines, _run_time):
        screened(spark.range(1000))
        for _ in range(4):
            spark.range(10, numPartitions=4).collect()
            time.sleep(0.5)
        seen_meanwhile.extend(
            rows(run_progress(spark, output_dir), "percent_done", "eta_seconds")
        )
        return {"tokens_processed": 1000}

    stage = Stage(
        "price-history",
        None,
        apply,
        "tokens_processed",
        items=lambda _: spark.range(1000),
    )
    run_stage(
        spark, stage, folder.path, output_dir, DEFAULT_RUN_TIME, note_seconds=0.05
    )
    assert (
        len(
            {
                percent
                for percent, eta in seen_meanwhile
                if 0 < percent < 100 and eta > 0
            }
        )
        >= 3
    )
    done = [note["items_done"] for note in read_progress_files(output_dir)]
    assert done == sorted(done) and (done[0], done[-1]) == (0, 1000) and done[-2] < 1000


@pytest.fixture(scope="module")
def noted(spark, small_tables, tmp_path_factory, start_ahead):
    loads = {
        load.__name__: load
        for load in (load_markets, load_comments, load_positions, load_trades)
    }
    root = tmp_path_factory.mktemp("progress")

    def run(name):
        loads[name](spark, small_tables, str(root / name), note_seconds=0.2)
        return read_progress_files(root / name)

    return start_ahead(run)


@pytest.mark.parametrize(
    "name", ["load_markets", "load_comments", "load_positions", "load_trades"]
)
def test_every_load_notes_progress_between_its_start_and_end(noted, name):
    done = [note["items_done"] for note in noted[name].result()]
    assert done == sorted(done) and 0 == done[0] < done[-2] < done[-1]
