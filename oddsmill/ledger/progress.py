"""Progress reporting for running jobs, based on Spark's status tracker and streaming events."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import listener

from oddsmill.ledger.recorder import Run

logger = logging.getLogger(__name__)

PROGRESS_INTERVAL_SECONDS = 10.0
# Metrics that a streaming query observes under this name are added to its run's counters.
OBSERVED_COUNTERS = "counters"

_LAST_EVENT_TIMEOUT_SECONDS = 60
_active_tracker: ContextVar[StageProgressTracker | None] = ContextVar(
    "meter", default=None
)


class StageProgressTracker:
    """Estimates the progress of a batch stage from its completed Spark tasks.

    A stage validates its input lines and then writes its tables; each step counts as half of the
    work. Adaptive query execution submits a step's jobs incrementally, so the estimate always
    assumes one more Spark stage as large as the largest so far. The item count is only known after
    validation, so earlier updates report the fraction of work done but no new items.
    """

    def __init__(
        self, spark: SparkSession, run: Run, every_seconds: float, items_before: int
    ):
        self._context = spark.sparkContext
        self._run = run
        self._every_seconds = every_seconds
        self.tag = f"oddsmill-stage-{uuid.uuid4().hex}"
        self._began = time.monotonic()
        self._lock = threading.Lock()
        self._ended = threading.Event()
        self._items: DataFrame | int = 0
        self._items_before = items_before
        self._steps_done, self._share = 0, 0.0
        self._settled_jobs: set[int] = set()
        self._tasks: dict[int, tuple[int, int]] = {}

    def watch(self) -> None:
        while not self._ended.wait(self._every_seconds):
            self._note()

    def stop(self) -> None:
        self._ended.set()

    def screened(self, items: DataFrame) -> None:
        with self._lock:
            self._items, self._steps_done, self._tasks = items, 1, {}
            self._settled_jobs |= self._jobs()
        if time.monotonic() - self._began >= self._every_seconds:
            self._note()

    def _note(self) -> None:
        with self._lock:
            fraction = (self._steps_done + self._share_of_step()) / 2
            if fraction <= self._share:
                return
            # Count lazily, so a stage that ends before its first update skips the count.
            if isinstance(self._items, DataFrame):
                self._items = self._items.count()
            self._share, items_done = fraction, self._items_before + int(
                fraction * self._items
            )
            self._run.progress(items_done, work_done=round(fraction, 4))
        eta = (time.monotonic() - self._began) * (1 / fraction - 1)
        logger.info(
            "%.0f%% of the work and %d items done, %.0f s to go",
            100 * fraction,
            items_done,
            eta,
        )

    def _share_of_step(self) -> float:
        status_tracker = self._context.statusTracker()
        for job in filter(
            None, map(status_tracker.getJobInfo, self._jobs() - self._settled_jobs)
        ):
            for stage in filter(None, map(status_tracker.getStageInfo, job.stageIds)):
                # A job also lists stages that were skipped because their output already exists.
                if stage.numCompletedTasks or stage.numActiveTasks:
                    self._tasks[stage.stageId] = stage.numCompletedTasks, stage.numTasks
            if job.status != "RUNNING":
                self._settled_jobs.add(job.jobId)
        task_counts = [num_tasks for _, num_tasks in self._tasks.values()]
        return sum(map(min, self._tasks.values())) / (
            sum(task_counts) + max(task_counts, default=1)
        )

    def _jobs(self) -> set[int]:
        return set(self._context._jsc.sc().statusTracker().getJobIdsForTag(self.tag))


@contextmanager
def metered(
    spark: SparkSession,
    run: Run,
    every_seconds: float = PROGRESS_INTERVAL_SECONDS,
    items_before: int = 0,
) -> Iterator[None]:
    """Poll the block's Spark jobs at a fixed interval and log progress whenever it has advanced."""
    if every_seconds <= 0:
        raise ValueError("the interval between progress notes must be positive")
    tracker = StageProgressTracker(spark, run, every_seconds, items_before)
    polling_thread = InheritableThread(tracker.watch, session=spark, daemon=True)
    polling_thread.start()
    token = _active_tracker.set(tracker)
    spark.sparkContext.addJobTag(tracker.tag)
    try:
        yield
    finally:
        spark.sparkContext.removeJobTag(tracker.tag)
        _active_tracker.reset(token)
        tracker.stop()
        polling_thread.join()


def screened(items: DataFrame) -> None:
    """Notify the active tracker, if any, that `items` are validated and only the write remains."""
    if tracker := _active_tracker.get():
        tracker.screened(items)


class BatchProgressReporter(listener.StreamingQueryListener):
    """Logs a streaming query's progress and Spark's batch metrics after each micro-batch.

    Each batch's increments to `counters` come from `count` or from the query's observed metrics.
    """

    def __init__(self, run: Run, progress: str):
        self.query_name = f"oddsmill_{run.run_id}"
        self.counters: Counter[str] = Counter({progress: 0})
        self._run, self._progress = run, progress
        self._counts: dict[int, dict[str, int]] = {}
        self._started: uuid.UUID | None = None
        self._ended = threading.Event()

    def count(self, batch_id: int, counts: dict[str, int]) -> None:
        self._counts[batch_id] = counts

    @contextmanager
    def listening(self, spark: SparkSession) -> Iterator[None]:
        """Listen to the query named `query_name`, which must terminate inside the block."""
        spark.streams.addListener(self)
        try:
            yield
        finally:
            # Listener events are delivered in order, but asynchronously.
            if self._started and not self._ended.wait(_LAST_EVENT_TIMEOUT_SECONDS):
                logger.warning("Spark has dropped events of %s", self.query_name)
            spark.streams.removeListener(self)
            while self._counts:
                self.counters.update(self._counts.popitem()[1])

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._started = event.runId

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        batch = event.progress
        if batch.runId != self._started or "addBatch" not in batch.durationMs:
            return
        self.counters.update(self._counts.pop(batch.batchId, {}))
        if observed := batch.observedMetrics.get(OBSERVED_COUNTERS):
            self.counters.update(observed.asDict())
        self._run.progress(
            self.counters[self._progress],
            batch_ms=batch.durationMs["triggerExecution"],
            state_rows=sum(state.numRowsTotal for state in batch.stateOperators),
            state_rows_updated=sum(
                state.numRowsUpdated for state in batch.stateOperators
            ),
        )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId == self._started:
            self._ended.set()
