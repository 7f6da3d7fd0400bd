"""The full load as a scheduled job that processes only the lines received since its last run."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.ledger.progress import metered
from oddsmill.ledger.recorder import Run, recorded_run
from oddsmill.ledger.runs import run_summary
from oddsmill.operators.joins import skew_join
from oddsmill.plans.full import LOADED_TABLES, STAGES
from oddsmill.plans.runner import Stage
from oddsmill.runtime.files import HadoopPath
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.warehouse import Commit, Warehouse
from oddsmill.streaming.rescreening import RowHistory
from oddsmill.streaming.runner import for_each_batch


def scheduled_full_load(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    seed_dir: str | None = None,
    start_empty: bool = False,
) -> DataFrame:
    """Load new markets, comments and prices into all their tables and return the run summary.

    New lines are applied to the current tables with the same logic as `load_all`, so a new market
    gets its comments and prices in the same run. Each line is processed once, even if redelivered:
    a line whose event or token is unknown at that point is skipped permanently. A new warehouse
    requires all seed tables in `seed_dir` (default: `landing_dir`) unless `start_empty` is set.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir or landing_dir)
    landing_path = HadoopPath(spark, landing_dir)
    with recorded_run(spark, output_dir, "all", run_time) as run:
        if not landing_path.exists():
            raise FileNotFoundError(landing_dir)
        warehouse.snapshot().require(() if start_empty else LOADED_TABLES)
        for stage in STAGES:
            _load_new_lines(stage, landing_path, warehouse, run, run_time)
    return run_summary(spark, output_dir, run.run_id).drop("errors")


def _load_new_lines(
    stage: Stage,
    landing_path: HadoopPath,
    warehouse: Warehouse,
    run: Run,
    run_time: datetime,
) -> None:
    feed = stage.feed
    initial_snapshot = warehouse.snapshot()
    counters = Counter()

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        commit = Commit(warehouse.snapshot())
        lines = materialize(batch)
        history = RowHistory(
            f"loaded_{feed.name}", commit.base, lines.select("seq").distinct()
        )
        new_lines = skew_join(lines, history.recent.select("seq"), ["seq"], "left_anti")
        with metered(warehouse.spark, run, items_before=counters[stage.progress]):
            counters.update(stage.apply(commit, new_lines, run_time))
        commit.write([history.change()])
        commit.publish()
        run.progress(counters[stage.progress])

    if not (landing_path / feed.name).exists():
        return
    stage.begin(run, initial_snapshot)
    # Read all new files in one batch, because the load rules apply to a delivery as a whole.
    stream_df = feed.read_stream(
        warehouse.spark, landing_path.path, files_per_batch=None
    )
    for_each_batch(
        stream_df, f"{warehouse.root}/streams/all-{feed.name}", process_batch
    )
    stage.end(run, warehouse.snapshot(), initial_snapshot.version, counters)
