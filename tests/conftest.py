from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from oddsmill.runtime.session import build_session
from tests.building import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "oddsmill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional UTC offset with DST exposes results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _sample_data_dir("sf0.1")


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write, including temporary tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@pytest.fixture
def written_plans() -> Iterator[list[str]]:
    with recorded_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def start_ahead(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[..., dict[str, Future]]]:
    """Yield a function that submits a job to a thread pool for each selected test in the module.

    Each job receives its test's `name` parameter. Query planning dominates the runtime on small
    tables, so running the jobs concurrently saves minutes.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    names = [
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield lambda job: {name: pool.submit(job, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    """Create a data directory with empty tables for the test to populate."""
    return Folder(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force large-scale query plans on small data: no broadcast joins or partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
