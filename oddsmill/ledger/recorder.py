"""Writer for the append-only run log, which has one folder of JSON Lines files per run."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill.functions.times import timestamp_literal
from oddsmill.runtime.files import HadoopPath
from oddsmill.sources.feeds import RUN_LOG

RUN_TYPES = (
    "markets",
    "comments",
    "prices",
    "price-history",
    "user-positions",
    "user-trades",
    "all",
)
FINAL_STATES = ("completed", "failed")


class Run:
    """The log of a single run in an output folder. Run IDs increase over time."""

    def __init__(self, log_folder: HadoopPath, run_id: int, run_type: str):
        self.run_id = run_id
        self.run_type = run_type
        self._folder = log_folder / f"{run_id}.{run_type}"
        self._stage: str | None = None
        self._items_total: int | None = None

    def start(self, run_time: datetime) -> None:
        self._note(
            "start", "start", run_type=self.run_type, run_time=run_time.isoformat()
        )

    def run_time(self) -> datetime:
        """Return the timestamp that the run writes to its rows."""
        return datetime.fromisoformat(self._entry("start")["run_time"])

    def status(self) -> str:
        return self._entry("complete").get("status", "running")

    def begin(self, stage: str, items_total: int | None) -> None:
        """Log the start of a stage, with its total item count if known."""
        self._stage, self._items_total = stage, items_total
        self.progress(0)

    def progress(self, items_done: int, **metrics: float) -> None:
        """Log the current stage's progress. Extra `metrics` are for readers of the raw log."""
        fields = {"items_done": items_done, "items_total": self._items_total, **metrics}
        self._note(
            f"progress-{time.time_ns()}", "progress", stage=self._stage, **fields
        )

    def count(self, stage: str, counters: Mapping[str, int]) -> None:
        """Set the given run counters, leaving the others unchanged."""
        self._note(
            f"{stage}-counters", "counters", stage=stage, counters=dict(counters)
        )

    def report_errors(self, stage: str, rejected_df: DataFrame) -> None:
        """Log one error per quarantined line. Uses Spark because the volume can be large."""
        line_label = F.concat(F.lit(f"{stage} line "), "seq")
        rejected_df.select(
            F.xxhash64(F.lit(self.run_id), F.lit(stage), "seq").alias("entry_id"),
            F.lit(self.run_id).alias("run_id"),
            timestamp_literal(datetime.now(timezone.utc)).alias("logged_at"),
            F.lit("error").alias("kind"),
            F.lit(stage).alias("stage"),
            F.concat_ws(": ", line_label, "entity_id", "reason", "fetch_error").alias(
                "message"
            ),
        ).write.json(f"{self._folder.path}/{stage}-errors")

    def complete(self, status: str, message: str | None = None) -> None:
        """Record the final status unless the run has already ended. `message` is a fatal error."""
        if self.status() != "running":
            return
        if message:
            self._note(
                f"fatal-{time.time_ns()}", "error", stage=self._stage, message=message
            )
        self._note("complete", "complete", status=status, message=message)

    def _entry(self, file_name: str) -> dict[str, Any]:
        file = self._folder / f"{file_name}.json"
        return json.loads(file.read_text()) if file.exists() else {}

    def _note(self, file_name: str, kind: str, **values: Any) -> None:
        entry = {
            "entry_id": time.time_ns(),
            "run_id": self.run_id,
            "logged_at": datetime.now(timezone.utc).isoformat(timespec="milliseconds"),
            "kind": kind,
            **values,
        }
        self._folder.create_file(f"{file_name}.json", json.dumps(entry) + "\n")


def _get_log_folder(spark: SparkSession, output_dir: str) -> HadoopPath:
    return HadoopPath(spark, f"{output_dir}/{RUN_LOG.name}")


def get_latest_run(spark: SparkSession, output_dir: str, run_type: str) -> Run | None:
    log_folder = _get_log_folder(spark, output_dir)
    folder_name = log_folder.last_name(f"*.{run_type}")
    return (
        Run(log_folder, int(folder_name.partition(".")[0]), run_type)
        if folder_name
        else None
    )


@contextmanager
def recorded_run(
    spark: SparkSession, output_dir: str, run_type: str, run_time: datetime
) -> Iterator[Run]:
    """Record the block as a run: 'completed' if it exits normally, 'failed' if it raises.

    A killed process cannot record its final status, so the next run of that type marks it 'failed'.
    """
    previous_run = get_latest_run(spark, output_dir, run_type)
    if previous_run:
        previous_run.complete("failed", "the run was stopped without a trace")
    run = Run(_get_log_folder(spark, output_dir), time.time_ns() // 1000, run_type)
    run.start(run_time)
    try:
        yield run
    except BaseException as error:
        run.complete("failed", f"{type(error).__name__}: {error}")
        raise
    run.complete("completed")
