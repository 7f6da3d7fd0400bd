from datetime import datetime, timezone

from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.ledger.runs import recent_runs
from oddsmill.plans.markets import load_markets, market_rejects, refresh_events
from oddsmill.plans.snapshots import capture_price_snapshots
from oddsmill.reports.markets import tag_overview
from oddsmill.sources import tables
from oddsmill.sources.feeds import MARKET_FEED
from tests.building import (
    BASE_TIME,
    at,
    event,
    feed_line,
    market,
    outcome,
    read_published_table,
)
from tests.comparing import rows

QUARANTINE = tables.quarantine_table(MARKET_FEED)


def test_upsert_skips_absent_keys_applies_nulls_and_always_overwrites_dates(
    spark, folder, output_dir
):
    stored_values = dict(
        category="Sports", question="Old?", closed_time=at(), clob_token_ids=["t"]
    )
    folder.write(
        stored_markets=[
            market("stored", **stored_values),
            market("untouched", **stored_values),
        ],
        market_feed=[
            feed_line(
                3,
                {
                    "id": "new",
                    "category": "second",
                    "endDate": "2025-05-01",
                    "score": "high",
                },
            ),
            feed_line(1, {"id": "stored", "category": None, "clobTokenIds": "oops"}),
            feed_line(
                2,
                {
                    "id": "new",
                    "category": "first",
                    "closed": None,
                    "volume24hrClob": 2.5,
                },
            ),
            feed_line(
                2,
                {
                    "id": "new",
                    "category": "first",
                    "closed": None,
                    "volume24hrClob": 2.5,
                },
            ),
        ],
    )
    markets = load_markets(spark, folder.path, output_dir)

    assert rows(markets, "market_id", "category", "question", "active", "closed") == [
        ("new", "second", None, False, None),
        ("stored", None, "Old?", None, None),
        ("untouched", "Sports", "Old?", None, None),
    ]
    assert rows(markets, "market_id", "clob_token_ids", "end_date", "closed_time") == [
        ("new", [], datetime(2025, 5, 1, tzinfo=timezone.utc), None),
        ("stored", [], None, None),
        ("untouched", ["t"], None, at()),
    ]
    assert rows(markets, "market_id", "scraped_at", "created_in_db") == [
        ("new", DEFAULT_RUN_TIME, DEFAULT_RUN_TIME),
        ("stored", DEFAULT_RUN_TIME, BASE_TIME),
        ("untouched", BASE_TIME, BASE_TIME),
    ]
    new_market = read_published_table(spark, output_dir, tables.MARKETS).filter(
        "market_id = 'new'"
    )
    assert rows(new_market, "volume_24hr_clob", "score", "new") == [(2.5, None, False)]


def test_rejected_records_get_first_matching_reason(spark, folder, output_dir):
    # The first payload is intentionally truncated.
    cases = [
        ('{"id": "a", "slu', "unreadable"),
        ({"id": "a", "events": [{"id": "e", "volume": "n/a"}]}, "unreadable"),
        ({"endDate": "soon"}, "missing_id"),
        ({"id": "a", "tags": [None]}, "missing_id"),
        (
            {
                "id": "a",
                "slug": "free",
                "tags": [{"id": "t", "createdAt": "2025-13-01"}],
            },
            "bad_date",
        ),
        ({"id": "a", "clobTokenIds": '["x"]', "outcomes": "oops"}, "bad_outcomes"),
        ({"id": "a", "clobTokenIds": "[]", "outcomes": "oops", "slug": None}, None),
        ({"id": "a", "events": [{"id": "e", "endDate": "to be announced"}]}, None),
        ({"id": "b", "slug": "free"}, None),
        ({"id": "a", "slug": "free"}, "slug_taken"),
        ({"id": "holder", "slug": "renamed"}, None),
        ({"id": "c", "slug": "held"}, "slug_taken"),
        ({"id": "c", "slug": "Held", "events": [{"id": "e2", "slug": "free"}]}, None),
        ({"id": "d", "events": [{"id": "e3", "slug": "stored-event"}]}, "slug_taken"),
        ({"id": "d", "events": [{"id": "stored", "slug": "free"}]}, None),
        (
            {"id": "e", "tags": [{"id": "t1", "slug": "s"}, {"id": "t2", "slug": "s"}]},
            "slug_taken",
        ),
    ]
    lines = [feed_line(seq, payload) for seq, (payload, _) in enumerate(cases)]
    folder.write(
        stored_markets=[market("holder", slug="held")],
        stored_events=[event("stored", slug="stored-event")],
        market_feed=[
            *lines,
            *lines,
            feed_line(98),
            feed_line(99, fetch_error="timeout"),
        ],
    )
    expected = [(seq, reason) for seq, (_, reason) in enumerate(cases) if reason]
    assert (
        rows(market_rejects(spark, folder.path, output_dir), "seq", "reason")
        == expected
    )
    assert rows(
        read_published_table(spark, output_dir, QUARANTINE), "seq", "payload"
    ) == [
        *((seq, lines[seq]["payload"]) for seq, _ in expected),
        (99, None),
    ]


def test_nested_tables_are_merged_across_two_loads(spark, folder, output_dir):
    def build_payload(market_id, title, tag_id, token_ids, outcome_texts):
        return {
            "id": market_id,
            "events": [
                {"id": "e", "title": title, "featured": None, "tweetCount": 3},
                {"id": "old", "title": title},
            ],
            "tags": [{"id": tag_id, "label": title}] * 2,
            "clobTokenIds": token_ids,
            "outcomes": outcome_texts,
        }

    def read_rows(table, *columns):
        return rows(read_published_table(spark, output_dir, table), *columns)

    folder.write(
        stored_events=[event("old", title="Frozen")],
        stored_outcomes=[outcome(40, "x", "gone", outcome_text="Kept", prices_count=7)],
        market_feed=[
            feed_line(
                1,
                build_payload(
                    "m1", "First", "t1", '["a", null, "b", "x"]', '["Yes", "Skipped"]'
                ),
            ),
            feed_line(2, build_payload("m2", "Second", "t1", "null", '["Up", "Down"]')),
        ],
    )
    load_markets(spark, folder.path, output_dir)
    first_ids = dict(read_rows(tables.OUTCOMES, "token_id", "outcome_id"))
    folder.write(
        market_feed=[
            feed_line(
                3, build_payload("m2", "Third", "t2", '["a", "c"]', '["No", null]')
            )
        ]
    )
    load_markets(spark, folder.path, output_dir, run_time=at(days=200))

    assert read_rows(
        tables.EVENTS, "event_id", "title", "closed", "featured", "tweet_count"
    ) == [
        ("e", "First", False, None, 3),
        ("old", "Frozen", None, None, None),
    ]
    assert read_rows(tables.TAG_LINKS) == [("m1", "t1"), ("m2", "t1"), ("m2", "t2")]
    assert len(read_rows(tables.EVENT_LINKS)) == 4
    assert read_rows(
        tables.OUTCOMES, "token_id", "market_id", "outcome_text", "prices_count"
    ) == [
        ("a", "m2", "Yes", 0),
        ("b", "m1", "", 0),
        ("c", "m2", "", 0),
        ("x", "m1", "Kept", 7),
    ]
    ids = dict(read_rows(tables.OUTCOMES, "token_id", "outcome_id"))
    assert (
        ids.items() > first_ids.items()
        and ids["x"] == 40
        and len(set(ids.values())) == 4
    )
    assert rows(tag_overview(spark, output_dir), "label", "markets") == [
        ("First", 2),
        ("Third", 1),
    ]
    runs = rows(
        recent_runs(spark, output_dir), "recency", "markets_scraped", "outcomes_scraped"
    )
    assert runs == [(1, 1, 2), (2, 2, 4)]


def test_refresh_updates_events_and_preserves_stored_slugs(spark, folder, output_dir):
    incoming_events = [
        {"id": "changed", "slug": "other", "title": "First", "volume": 2},
        {"id": "changed", "title": None},
        {"id": "same", "slug": "filled in"},
        {"id": "new", "slug": "new"},
    ]
    folder.write(
        stored_events=[
            event("changed", slug="kept", title="Old"),
            event("same"),
            event("unseen"),
        ],
        market_feed=[feed_line(1, {"id": "m", "events": incoming_events})],
    )
    events = refresh_events(spark, folder.path, output_dir)
    assert rows(events, "event_id", "title", "volume", "closed", "state") == [
        ("changed", None, 2.0, None, "changed"),
        ("new", None, None, False, "new"),
        ("same", None, None, None, "same"),
        ("unseen", None, None, None, "same"),
    ]
    slugs = dict(
        rows(read_published_table(spark, output_dir, tables.EVENTS), "event_id", "slug")
    )
    assert slugs == {"changed": "kept", "new": "new", "same": None, "unseen": None}


def test_quarantined_lines_can_be_replayed(spark, folder, output_dir, tmp_path):
    folder.write(
        stored_markets=[market("holder", slug="wanted")],
        market_feed=[
            feed_line(1, {"id": "holder", "slug": "other"}),
            feed_line(2, {"id": "m", "slug": "wanted"}),
        ],
    )
    assert rows(load_markets(spark, folder.path, output_dir), "slug") == [("other",)]

    replay_dir = str(tmp_path / "replay")
    MARKET_FEED.land(read_published_table(spark, output_dir, QUARANTINE), replay_dir)
    assert rows(load_markets(spark, replay_dir, output_dir), "slug") == [
        ("other",),
        ("wanted",),
    ]
    assert read_published_table(spark, output_dir, QUARANTINE).isEmpty()


def test_snapshots_are_appended_once_per_timestamp(spark, folder, output_dir):
    outcome_fields = {
        "outcomes": '["Yes", null, "Tie"]',
        "outcome_prices": '["0.25", "NaN"]',
    }
    folder.write(
        stored_markets=[
            market("m", clob_token_ids=["a"], **outcome_fields),
            market("bare"),
        ]
    )
    for day in (1, 2, 1):
        snapshots = capture_price_snapshots(
            spark, folder.path, output_dir, at(days=day)
        )
        assert rows(
            snapshots, "outcome_index", "outcome_text", "token_id", "price"
        ) == [
            (0, "Yes", "a", 0.25),
            (1, "", None, None),
            (2, "Tie", None, None),
        ]
    assert read_published_table(spark, output_dir, tables.MARKET_SNAPSHOTS).count() == 4
    assert (
        read_published_table(spark, output_dir, tables.OUTCOME_SNAPSHOTS).count() == 6
    )
    assert rows(
        recent_runs(spark, output_dir), "recency", "status", "snapshots_taken"
    ) == [
        (1, "completed", 0),
        (2, "completed", 2),
        (3, "completed", 2),
    ]
