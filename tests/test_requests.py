"""Test batched read requests against a nested-loop reference implementation."""

import random

import pytest

from oddsmill.operators.requests import match_requests
from tests.building import at, create_df
from tests.comparing import collect_plan_metrics, rows

ROW_SCHEMA = "row_no BIGINT, owner STRING, kind INT, ts TIMESTAMP"
REQUEST_SCHEMA = (
    "request_id BIGINT, owner STRING, kind BIGINT, from_ts TIMESTAMP, to_ts TIMESTAMP"
)


def run_requests(spark, requests, table):
    return match_requests(
        create_df(spark, REQUEST_SCHEMA, requests),
        create_df(spark, ROW_SCHEMA, table),
        ["owner", "kind"],
        "ts",
    )


def matches_request(request, row):
    _, *filters, start, end = request
    _, *values, ts = row
    in_range = (start is None or ts and start <= ts) and (
        end is None or ts and ts < end
    )
    return in_range and all(
        filter_value in (None, value) for filter_value, value in zip(filters, values)
    )


def test_filter_combinations_match_nested_loop_reference(spark, like_a_cluster):
    rng = random.Random(1)
    timestamps = [
        None,
        *(
            at(hours=hours)
            for hours in (-(10**6), 0, 0.5, 1, 1.25, 2, 100, 168, 169, 5000)
        ),
    ]
    choices = [[None, None, "", "a", "A", "a "], [None, 0, 1], timestamps]
    table = [(row_no, *map(rng.choice, choices)) for row_no in range(120)]
    requests = [
        (request_id, *map(rng.choice, [*choices, timestamps]))
        for request_id in range(600)
    ]
    result_df = run_requests(spark, requests, table)
    expected = [
        (request[0], row[0])
        for request in requests
        for row in table
        if matches_request(request, row)
    ]
    assert rows(result_df, "request_id", "row_no") == expected
    assert "NestedLoop" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_short_ranges_on_hot_key_shuffle_only_nearby_rows(spark, like_a_cluster):
    table = [(row_no, "busy", 0, at(hours=row_no)) for row_no in range(5000)]
    requests = [
        (n, "busy", None, at(hours=100 * n), at(hours=100 * n + 1)) for n in range(50)
    ]
    result_df = run_requests(spark, requests, table)
    assert rows(result_df, "request_id", "row_no") == [(n, 100 * n) for n in range(50)]
    assert (
        max(collect_plan_metrics(result_df, "Exchange", "shuffleRecordsWritten")) <= 110
    )


@pytest.mark.parametrize(
    ("requests", "table"), [([], [(1, "a", 1, None)]), ([(1,)], [])]
)
def test_empty_input_returns_no_rows(spark, requests, table):
    assert rows(run_requests(spark, requests, table)) == []
