"""Intermediate tables in the cluster's shared checkpoint directory.

Reused results and the state of iterative jobs are materialized as Parquet. This truncates lineage
in a way that survives executor loss, enables column pruning downstream, and gives Spark accurate
size statistics for choosing join strategies.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from oddsmill.runtime.files import ManagedFolder

ObservedResult = tuple[DataFrame, dict[str, Any]]
Operator = TypeVar("Operator", bound=Callable[..., DataFrame])

# Internal output needs no _SUCCESS marker because no reader waits for one.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# Dictionary encoding costs more time than it saves on a table that is read only a few times.
_SCRATCH_PARQUET_OPTIONS = NO_SUCCESS_MARKER_OPTIONS | {
    "parquet.enable.dictionary": "false"
}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="oddsmill-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir`, defaulting to a new scratch directory for trial runs."""
    return output_dir or ManagedFolder(spark, get_scratch_root(spark), "output").path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within this context on exit."""
    temp_dir = ManagedFolder(spark, get_scratch_root(spark), "temporary")
    token = _temporary_folder.set(temp_dir.path)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        temp_dir.remove()


def save(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `rows` as Parquet and return a DataFrame that reads them back. `path` must not exist."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return a DataFrame that reads the result."""
    return save(
        rows, _create_table_folder(rows.sparkSession).path, **_SCRATCH_PARQUET_OPTIONS
    )


def materialize_with_metrics(rows: DataFrame, **metrics: Column) -> ObservedResult:
    """Like `materialize`, but also return aggregate metrics observed in the same pass."""
    return IterationState().advance(rows, **metrics)


def leaves_only_its_result(operator: Operator) -> Operator:
    """Decorate an operator to materialize its result and delete its intermediate tables.

    The operator must take a DataFrame as its first argument.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        result_dir = _create_table_folder(rows.sparkSession)
        with temporary_tables(rows.sparkSession):
            return save(
                operator(rows, *args, **kwargs),
                result_dir.path,
                **_SCRATCH_PARQUET_OPTIONS,
            )

    return wrapper


class IterationState:
    """Checkpointed state of an iterative job. Only the latest checkpoint is retained."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def advance(self, rows: DataFrame, **metrics: Column) -> ObservedResult:
        """Materialize the next state and collect its metrics, then delete the previous state."""
        previous_dir, self._folder = self._folder, _create_table_folder(
            rows.sparkSession
        )
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        state = save(
            rows.observe(observation, *metric_exprs),
            self._folder.path,
            **_SCRATCH_PARQUET_OPTIONS,
        )
        if previous_dir:
            previous_dir.remove()
        return state, observation.get


def _create_table_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(
        spark, _temporary_folder.get() or get_scratch_root(spark), "table"
    )
