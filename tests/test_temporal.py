import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from oddsmill.functions.times import HOUR_MS
from oddsmill.operators import ordered
from oddsmill.operators.joins import exclude_keys, prefilter_by_keys
from oddsmill.operators.temporal import as_of_join, with_time_window_totals
from oddsmill.reports.prices import outcome_price_summary, trailing_price_intervals
from tests.building import at, create_df, outcome, price
from tests.comparing import collect_plan_metrics, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def generate_timestamps(rng, count):
    """Generate timestamps that often tie or fall 1 ms from each other or a day boundary."""
    return [
        at(hours=12 * rng.randrange(40), milliseconds=rng.choice([-1, 0, 0, 1]))
        for _ in range(count)
    ]


def test_as_of_join_finds_latest_point_with_unbounded_lookback(spark):
    rng = random.Random(4)
    sizes = {1: 80, 2: 3}
    points = {
        (key, ts): rng.random()
        for key in sizes
        for ts in generate_timestamps(rng, sizes[key])
    }
    timestamps = [*generate_timestamps(rng, 300), None]
    queries = [(n, rng.choice([1, 2, 3, None]), ts) for n, ts in enumerate(timestamps)]

    def get_latest_point(key, query_ts):
        candidates = [
            (ts, v)
            for (k, ts), v in points.items()
            if k == key and query_ts and ts <= query_ts
        ]
        return max(candidates, default=(None, None))

    series_df = create_df(
        spark, "k INT, ts TIMESTAMP, v DOUBLE", [(*key, v) for key, v in points.items()]
    )
    queries_df = create_df(spark, "n INT, k INT, asked TIMESTAMP", queries)
    joined_df = as_of_join(queries_df, series_df, "k", "asked", "ts")
    assert rows(joined_df, "n", "ts", "v") == [
        (n, *get_latest_point(key, query_ts)) for n, key, query_ts in queries
    ]


def test_time_window_totals_match_brute_force(spark):
    rng = random.Random(5)
    events = [
        (rng.choice("aaab"), ts, rng.randrange(100))
        for ts in generate_timestamps(rng, 60)
    ]
    queries = [
        (n, rng.choice("abc"), ts) for n, ts in enumerate(generate_timestamps(rng, 200))
    ]
    day = timedelta(hours=24)
    expected = []
    for n, key, query_ts in queries:
        before = [
            v for k, ts, v in events if k == key and query_ts - day <= ts < query_ts
        ]
        after = [
            v for k, ts, v in events if k == key and query_ts <= ts <= query_ts + day
        ]
        if before or after:
            expected.append(
                (n, sum(before) if before else None, sum(after) if after else None)
            )

    totals_df = with_time_window_totals(
        create_df(spark, "n INT, k STRING, asked TIMESTAMP", queries),
        create_df(spark, "k STRING, ts TIMESTAMP, v INT", events),
        keys=["k"],
        at="asked",
        event_at="ts",
        span_ms=24 * HOUR_MS,
        amounts={"v": F.col("v")},
    )
    assert rows(totals_df, "n", "v_before", "v_after") == expected


@pytest.fixture
def chunk_sizes(monkeypatch):
    """Record the row count of each chunk in an ordered scan."""
    sizes, chunked_cls = [], ordered.Chunked

    def record_chunk_sizes(df, split_groups_df):
        sizes.extend(
            count for _, count in rows(df.groupBy(ordered.CHUNK_COLUMN).count())
        )
        return chunked_cls(df, split_groups_df)

    monkeypatch.setattr(ordered, "Chunked", record_chunk_sizes)
    return sizes


def test_as_of_join_splits_skewed_day_and_prunes_other_days(spark, chunk_sizes):
    points = [
        (1, at(days=day, seconds=n), float(n)) for day in (0, 1) for n in range(20_000)
    ]
    queries = [(n, 1, at(days=1, seconds=n + 0.5)) for n in range(0, 20_000, 500)]
    joined_df = as_of_join(
        create_df(spark, "n INT, k INT, asked TIMESTAMP", queries),
        create_df(spark, "k INT, ts TIMESTAMP, v DOUBLE", points),
        "k",
        "asked",
        "ts",
    )
    assert rows(joined_df, "n", "v") == [(n, n) for n, _, _ in queries]
    assert max(chunk_sizes) < 5000 and sum(chunk_sizes) < 20_100


def test_gap_calculation_splits_skewed_day(spark, folder, chunk_sizes):
    prices = [price(1, at(seconds=n), 0.5) for n in range(20_000) if n != 777]
    summary_df = outcome_price_summary(
        spark, folder.write(stored_outcomes=[outcome(1, "a")], stored_prices=prices)
    )
    assert (
        rows(summary_df, "points", "longest_gap_ms") == [(19_999, 2000)]
        and max(chunk_sizes) < 5000
    )


def test_trailing_intervals_shuffle_only_recent_days(spark, folder):
    folder.write(stored_prices=[price(1, at(hours=hour), 0.5) for hour in range(5000)])
    intervals_df = trailing_price_intervals(spark, folder.path)
    assert (
        max(collect_plan_metrics(intervals_df, "Exchange", "shuffleRecordsWritten"))
        <= 8 * 24
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10).selectExpr("int(id) AS id")
    filtered_df = prefilter_by_keys(spark.range(100_000), keys_df, ["id"])
    assert (
        filtered_df.filter("id % 10 = 0").count() == 10_000
        and filtered_df.count() < 10_100
    )


def test_exclude_keys_keeps_false_positives_from_saturated_prefilter(
    spark, monkeypatch
):
    monkeypatch.setattr("oddsmill.operators.joins._SIEVE_WORDS", 2)
    unmatched_df = exclude_keys(spark.range(1000), spark.range(0, 1000, 10), ["id"])
    assert rows(unmatched_df) == [(n,) for n in range(1000) if n % 10]
