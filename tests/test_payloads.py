from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from oddsmill.sources.feeds import COMMENT_FEED, FEEDS, MARKET_FEED
from oddsmill.sources.landing import read_landing_files
from oddsmill.sources.payloads import PayloadSchema, fields, parse_lines
from oddsmill.sources.stored import run_sql
from tests.building import (
    at,
    comment_line,
    feed_line,
    position_line,
    price_line,
    trade_line,
)
from tests.comparing import assert_results_equal, to_records, rows

ITEM = PayloadSchema(
    fields("INT", "rank") + fields("TIMESTAMP", "seenAt"), tells_null_from_absent=True
)
SHAPE = PayloadSchema(
    fields("STRING", "id:thing_id")
    + fields("DOUBLE", "volume24hr")
    + fields("BOOLEAN", "isOpen")
    + fields("INT", "ownerID", checked=False),
    lists={"items": ITEM},
    tells_null_from_absent=True,
)


def parse_feed_lines(spark, folder, *lines):
    return parse_lines(MARKET_FEED.read(spark, folder.write(market_feed=lines)), SHAPE)


def test_each_line_is_classified_as_exactly_one_kind(spark, folder):
    result = parse_feed_lines(
        spark,
        folder,
        feed_line(0, {}, fetch_error="timeout"),
        feed_line(1),
        feed_line(2, " {} "),
    )
    assert rows(result, "seq", "line_kind") == [
        (0, "failed_request"),
        (1, "empty_page"),
        (2, "readable"),
    ]


def test_malformed_payloads_yield_no_partial_values(spark, folder):
    # These payloads are intentionally malformed.
    malformed = [
        "",
        "null",
        '"slow down"',
        "<html>",
        '[{"id": "a"}]',
        '{"id": "a", "volume24hr": 1',
        '{"id": "a"} and more',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"}, {"id": "b"}',
        '{"id": "a"}]}',
        "{'id': 'a'}",
        '{"id": "a", "volume24hr": NaN}',
        {"id": "a", "volume24hr": "n/a"},
        {"id": "a", "volume24hr": ""},
        {"id": "a", "volume24hr": {"usd": 1}},
        {"id": "a", "isOpen": "maybe"},
        '{"id": "a", "volume24hr": -1e999}',
        {"id": "a", "volume24hr": "NaN"},
        {"id": {"a": 1}},
        {"id": [1, 2]},
        {"id": "a", "items": [{"seenAt": {}}]},
        {"id": "a", "items": [{"rank": 3.0}]},
        {"id": "a", "items": {"rank": 1}},
        {"id": "a", "items": [7]},
        {"id": "a", "items": [{"rank": 1}, {"rank": 1.5}]},
        {"id": "a", "items": [{"rank": 2**40}]},
    ]
    result = parse_feed_lines(
        spark,
        folder,
        *(feed_line(seq, payload) for seq, payload in enumerate(malformed))
    )
    assert rows(result, "line_kind", "thing_id") == [("unreadable", None)] * len(
        malformed
    )


def test_string_fields_accept_scalars_including_json_like_strings(spark, folder):
    ids = {7: "7", True: "true", '["a"]': '["a"]', '{"id": {}}': '{"id": {}}'}
    lines = (
        feed_line(seq, {"id": value, "undeclared": {"id": []}})
        for seq, value in enumerate(ids)
    )
    assert rows(parse_feed_lines(spark, folder, *lines), "seq", "thing_id") == list(
        enumerate(ids.values())
    )


def test_unchecked_and_undeclared_keys_do_not_invalidate_records(spark, folder):
    result = parse_feed_lines(
        spark,
        folder,
        feed_line(
            0, {"ownerID": 7, "rewards": {"level": 2}, "corrupt": "x", "complete": 3}
        ),
        feed_line(1, {"ownerID": "nobody", "ID": "another key"}),
    )
    assert rows(result, "seq", "line_kind", "owner_id", "thing_id") == [
        (0, "readable", 7, None),
        (1, "readable", None, None),
    ]


def test_distinguishes_explicit_nulls_from_absent_keys_at_every_level(spark, folder):
    items = [{"rank": None}, {"seenAt": "soon"}, {"seenAt": "", "other": None}]
    payload = {"id": "null", "isOpen": None, "is_open": None, "items": items}
    (record,) = to_records(parse_feed_lines(spark, folder, feed_line(0, payload)))
    assert record["null_columns"] == ["is_open"]
    assert [item["null_columns"] for item in record["items"]] == [["rank"], [], []]
    assert [item["bad_date"] for item in record["items"]] == [False, True, False]


def test_landing_round_trip_preserves_lines(spark, folder, output_dir):
    # Synthetic text with every kind of line break.
    payload = '{"body": "größer 📉 \x85"}\r\n\n\x00"'
    lines = [
        feed_line(0, payload, "1", landed_at=at(milliseconds=7)),
        feed_line(1, ""),
        feed_line(2),
        feed_line(2),
    ]
    table = COMMENT_FEED.read(spark, folder.write(comment_feed=lines))
    COMMENT_FEED.land(table, output_dir)
    assert_results_equal(COMMENT_FEED.read(spark, output_dir), table)


def test_corrupt_landing_file_fails_the_job(spark, tmp_path):
    (tmp_path / "markets").mkdir()
    # The envelope is intentionally truncated.
    (tmp_path / "markets" / "0.json").write_text('{"seq": 1, "run_\n')
    with pytest.raises((PySparkException, Py4JJavaError)):
        MARKET_FEED.read(spark, str(tmp_path)).collect()


def test_landing_files_produce_typed_tables_and_line_counts(
    spark, folder, tmp_path, output_dir
):
    folder.write(
        # One payload is intentionally truncated.
        market_feed=[
            feed_line(0, {"id": "m"}),
            feed_line(0, {"id": "m"}),
            feed_line(1, '{"id'),
            feed_line(2),
        ],
        comment_feed=[
            comment_line(3, "c"),
            feed_line(4, fetch_error="502", landed_at=at(days=1)),
        ],
        price_feed=[price_line(5, "yes", (1, 0.5))],
        wallet_feed=[
            position_line(6, "w"),
            trade_line(7, "w", 1),
            feed_line(8, {}, feed="orders"),
        ],
    )
    landing_dir = str(tmp_path / "landing")
    for feed in FEEDS:
        feed.land(feed.read(spark, folder.path), landing_dir)

    read_landing_files(spark, landing_dir, output_dir)
    assert rows(read_landing_files(spark, landing_dir, output_dir)) == [
        ("comments", date(2025, 1, 1), 1, 0, 0, 0, 0, 1),
        ("comments", date(2025, 1, 2), 1, 0, 1, 0, 0, 0),
        ("markets", date(2025, 1, 1), 4, 1, 0, 1, 1, 1),
        ("positions", date(2025, 1, 1), 1, 0, 0, 0, 0, 1),
        ("prices", date(2025, 1, 1), 1, 0, 0, 0, 0, 1),
        ("trades", date(2025, 1, 1), 1, 0, 0, 0, 0, 1),
    ]
    markets = run_sql(spark, output_dir, "SELECT * FROM typed_markets")
    assert rows(markets, "seq", "line_kind", "market_id", "payload") == [
        (0, "readable", "m", None),
        (1, "unreadable", None, '{"id'),
        (2, "empty_page", None, None),
    ]
