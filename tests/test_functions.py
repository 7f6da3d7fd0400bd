import random
from datetime import date, datetime, timezone
from urllib.parse import parse_qs, urlencode, urlparse

from pyspark.sql import functions as F

from oddsmill.functions import text, times
from oddsmill.functions.urls import remove_query_parameter
from tests.building import create_df
from tests.comparing import rows


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def assert_maps(spark, transform, expected, sql_type="STRING"):
    input_df = create_df(spark, f"given {sql_type}", zip(expected))
    assert (
        dict(rows(input_df.withColumn("result", transform(F.col("given"))))) == expected
    )


def test_iso_dates_parse_to_utc_truncated_to_milliseconds(spark):
    invalid_dates = [
        "soon",
        "2025",
        "10:30",
        "2025-13-01",
        "2025-02-30",
        "2025-03-01\n",
        "now",
    ]
    assert_maps(
        spark,
        lambda _: F.expr(times.parse_date_sql("given")),
        {
            "2025-03-01": utc(2025, 3, 1),
            "2025-03-01T10:20": utc(2025, 3, 1, 10, 20),
            "2025-03-01T10:20-01:30": utc(2025, 3, 1, 11, 50),
            "2025-03-01 10:20:30": utc(2025, 3, 1, 10, 20, 30),
            "2025-03-01 10:20:30+00": utc(2025, 3, 1, 10, 20, 30),
            "2025-03-01T00:20:30+02:00": utc(2025, 2, 28, 22, 20, 30),
            "2025-03-01T10:20:30.123999Z": utc(2025, 3, 1, 10, 20, 30, 123000),
            **dict.fromkeys([None, "", *invalid_dates]),
        },
    )


def test_epoch_seconds_are_truncated_using_decimal_arithmetic(spark):
    assert_maps(
        spark,
        times.from_epoch_seconds,
        {
            1.001: utc(1970, 1, 1, 0, 0, 1, 1000),
            1750754730.2506: utc(2025, 6, 24, 8, 45, 30, 250000),
            -60.0: utc(1969, 12, 31, 23, 59),
            1e300: None,
            None: None,
        },
        "DOUBLE",
    )


def test_days_weeks_and_buckets_use_utc_including_before_epoch(spark):
    sunday_night = utc(2025, 6, 1, 23, 59, 59)
    pre_epoch = utc(1969, 12, 31, 23, 30)
    days = {sunday_night: date(2025, 6, 1), pre_epoch: date(1969, 12, 31)}
    weeks = {sunday_night: date(2025, 5, 26), pre_epoch: date(1969, 12, 29)}
    hours = {sunday_night: utc(2025, 6, 1, 23), pre_epoch: utc(1969, 12, 31, 23)}
    assert_maps(spark, times.utc_day, days, "TIMESTAMP")
    assert_maps(spark, times.utc_week, weeks, "TIMESTAMP")
    assert_maps(
        spark, lambda ts: times.bucket_start(ts, times.HOUR_MS), hours, "TIMESTAMP"
    )


def test_json_list_parses_only_well_formed_arrays(spark):
    # The malformed inputs are synthetic.
    invalid = [
        None,
        "",
        "null",
        "oops",
        '"a"',
        '{"x": 1}',
        '["a"',
        '["a"] x',
        '["a"]]',
        "['a']",
    ]
    expected = {
        '["a", null, 1]': ["a", None, "1"],
        " [] ": [],
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, text.json_list, expected)


def test_finite_number_parses_only_finite_decimals(spark):
    invalid = dict.fromkeys([None, "", "n/a", "NaN", "Infinity", "1e999", "1d", "0x10"])
    assert_maps(
        spark, text.finite_number, {"0": 0.0, ".5": 0.5, "-1e-3": -0.001, **invalid}
    )


def test_leading_integer(spark):
    expected = {"12": 12, "12ab": 12, " -3.7": -3, "+4": 4, "draft-9": None, "": None}
    assert_maps(spark, text.leading_integer, expected)
    expected_flags = {value: number is not None for value, number in expected.items()}
    assert_maps(spark, text.starts_with_integer, expected_flags | {"9" * 30: True})


def test_remove_query_parameter_matches_urllib(spark):
    query_params = [
        "schema=x",
        "Schema=y",
        "myschema=1",
        "a=1",
        "a=2",
        "b=3",
        "b=",
        "raw",
        "",
    ]
    rng = random.Random(1)
    expected = {}
    for _ in range(200):
        query = "&".join(rng.choices(query_params, k=rng.randrange(6)))
        parts = urlparse(
            url := f"https://site.example/p?{query}{rng.choice(['', '#a?schema=1'])}"
        )
        params = {
            key: values
            for key, values in parse_qs(parts.query).items()
            if key != "schema"
        }
        expected[url] = parts._replace(query=urlencode(params, doseq=True)).geturl()
    unchanged_urls = [
        None,
        "",
        "/p#f?schema=1",
        "/p?q=a%2Fb+c&x=a=b",
        *expected.values(),
    ]
    expected |= {url: url for url in unchanged_urls}
    assert_maps(spark, lambda url: remove_query_parameter(url, "schema"), expected)
