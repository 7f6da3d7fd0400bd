"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Amounts are rounded to six decimal places, and summation order can change the last digit.
ABSOLUTE_TOLERANCE = 1.1e-6


def sql_result(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def to_records(result: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Return the rows as dictionaries, with timestamps converted to UTC."""
    table = _to_arrow_table(result)
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples of the given columns (all columns by default)."""
    projected = (
        tuple(row[name] for name in columns or row) for row in to_records(result)
    )
    return sorted(projected, key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same schema and rows, ignoring row order."""
    actual_table = _to_arrow_table(actual)
    expected_table = _to_arrow_table(expected)
    assert _normalize_schema(actual_table) == _normalize_schema(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(rows(actual_table), rows(expected_table)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_utc(value: Any) -> Any:
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: Iterable[Any]) -> tuple:
    """Sort by non-float values first, so that rows align despite floating-point differences."""
    exact_values = [
        (type(value).__name__, repr(value) if isinstance(value, list) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=ABSOLUTE_TOLERANCE)
    return got == wanted


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        return str(data_type).partition("[")[0].partition("<")[0].removeprefix("large_")

    return [(column.name, normalize_type(column.type)) for column in table.schema]


def collect_plan_metrics(df: DataFrame, node_prefix: str, metric: str) -> list[int]:
    """Execute `df` and return `metric` for each plan node whose name starts with `node_prefix`."""

    def walk(node: Any) -> Iterator[int]:
        name = node.nodeName()
        if name.startswith(node_prefix):
            yield node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    # Some metrics are only set on a plan's first execution.
    fresh_df = df.select("*")
    fresh_df.collect()
    return list(walk(fresh_df._jdf.queryExecution().executedPlan()))
