"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from py4j.java_gateway import java_import
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# The library runs on any session; none of these settings is required for correctness.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Even with the UI disabled, Spark rebuilds the plan description for listeners after each stage.
    "spark.sql.ui.explainMode": "simple",
    # Display timestamps, and parse them in ad-hoc SQL, in the same time zone the tables use.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has the statistics that let a scan skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load compiles more than the default 100 classes, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Otherwise each streaming query gets its own class loader and recompiles the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "oddsmill", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; master and resource settings are left to ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName(name).config(map=settings).getOrCreate()
    # PySpark resolves these classes by simple name at every step of building a plan. Unless they
    # are imported, each lookup scans all of Spark's jars a dozen times.
    for class_name in ("api.python.PythonUtils", "sql.api.python.PythonSQLUtils"):
        java_import(spark._jvm, f"org.apache.spark.{class_name}")
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `job` to a few items, one thread each, so that small Spark jobs share the cluster."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, with_session(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run a few independent jobs concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
