"""Test lookup results, partition pruning and predicate pushdown."""

import pytest

from oddsmill.lookups.comments import read_checkpoints, read_comments
from oddsmill.lookups.listings import read_events, read_slug
from oddsmill.lookups.prices import read_outcomes, read_prices
from oddsmill.lookups.wallets import read_positions, read_trades, trades_in_time_range
from oddsmill.plans.wallets import load_positions
from oddsmill.reports.prices import price_lookback
from oddsmill.sources.stored import ensure_table_layout
from oddsmill.sources.tables import COMMENTS, PRICES
from oddsmill.sources.warehouse import MissingTableError
from tests import building as make
from tests.building import at, comment, feed_line, position_line, trade
from tests.comparing import collect_plan_metrics, rows


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("lookups")
    input_dir = make.Folder(root / "input").write(
        stored_prices=[make.price(n % 3, at(days=n), 0.5) for n in range(90)],
        stored_outcomes=[make.outcome(0, "t0"), make.outcome(1, "t1", "n")],
        stored_trades=[
            trade("a"),
            trade("b", "v", ts=at(days=60)),
            trade("c", condition_id="y", ts=at(days=61)),
        ],
        stored_comments=[
            comment("a", created_at=at()),
            comment("b", "a", "bob", created_at=at(days=60)),
            comment("c", "a", event_id="2"),
        ],
        stored_profiles=[
            make.profile("ann", "w", user_name="Ann"),
            make.profile("bob", "v"),
        ],
        stored_markets=[
            make.market("m", slug="s", event_ids=["1"]),
            make.market("n", slug="S"),
        ],
        stored_events=[
            make.event(
                "1",
                slug="s",
                active=True,
                closed=False,
                last_offset=5,
                last_scraped_at=at(),
            ),
            make.event("2", active=True, last_offset=0),
            make.event("3", last_scraped_at=at()),
        ],
        wallet_feed=[
            position_line(1, "w"),
            position_line(2, "w", conditionId="y"),
            position_line(3, "v"),
        ],
    )
    output_dir = str(root / "output")
    for table in (PRICES, COMMENTS):
        ensure_table_layout(spark, input_dir, output_dir, table)
    for _ in range(2):
        assert (
            trades_in_time_range(
                spark, input_dir, output_dir, at(), at(days=61)
            ).count()
            == 2
        )
    load_positions(spark, input_dir, output_dir, run_time=at())
    return output_dir


def pushed_filters(df):
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return " ".join(
        scans.apply(n).metadata().apply("PushedFilters") for n in range(scans.size())
    )


def test_price_time_range_scans_only_matching_week(spark, warehouse):
    prices_df = read_prices(spark, warehouse, 1, at(days=1), at(days=7))
    assert rows(prices_df, "ts") == [(at(days=1),), (at(days=4),)]
    assert collect_plan_metrics(prices_df, "Scan", "numFiles") == [1, 1]
    assert "EqualTo(outcome_id,1)" in pushed_filters(prices_df)
    assert read_prices(spark, warehouse, start=at(days=80)).count() == 10


def test_token_or_market_resolves_to_outcome_id_before_price_scan(spark, warehouse):
    prices_df = read_prices(spark, warehouse, token_id="t1", end=at(days=5))
    assert rows(prices_df, "ts", "market_id") == [(at(days=1), "n"), (at(days=4), "n")]
    assert "EqualTo(outcome_id,1)" in pushed_filters(prices_df)
    assert read_prices(spark, warehouse, token_id="t1", market_id="m").isEmpty()
    assert rows(read_outcomes(spark, warehouse, market_id="m"), "token_id") == [("t0",)]


def test_lookback_scans_only_matching_weeks(spark, warehouse):
    prices_df = price_lookback(spark, warehouse, days=7, until=at(days=10))
    assert rows(prices_df, "ts") == [(at(days=day),) for day in range(3, 11)]
    assert sorted(collect_plan_metrics(prices_df, "Scan", "numFiles")) == [1, 2]


def test_request_table_ranges_use_dynamic_partition_pruning(spark, warehouse, folder):
    ranges = [(1, 3, None), (50, 53, "t0"), (80, 20, None)]
    folder.write(
        read_requests=[
            {
                "request_id": n,
                "target": "prices",
                "from_ts": at(days=start),
                "to_ts": at(days=end),
                "token_id": token_id,
            }
            for n, (start, end, token_id) in enumerate(ranges)
        ]
    )
    prices_df = read_prices(
        spark, warehouse, requests=f"{folder.path}/read_requests.parquet"
    )
    assert rows(prices_df, "request_id", "ts") == [
        (0, at(days=1)),
        (0, at(days=2)),
        (1, at(days=51)),
    ]
    assert "dynamicpruning" in prices_df._jdf.queryExecution().executedPlan().toString()
    assert max(collect_plan_metrics(prices_df, "Scan", "numOutputRows")) <= 14


def test_checkpoint_age_filter_excludes_null_timestamps_and_offsets(spark, warehouse):
    stale_df = read_checkpoints(spark, warehouse, end=at(days=1), as_of=at(hours=2.5))
    assert rows(stale_df, "event_id", "age_hours") == [("1", 2)]
    assert rows(
        read_checkpoints(spark, warehouse, "2"), "last_offset", "age_hours"
    ) == [(0, None)]


def test_prior_positions_are_retained_unless_wallet_poll_succeeds(spark, folder):
    wallets = ["emptied", "failed", "refreshed", "unpolled"]
    folder.write(
        stored_profiles=[make.profile(wallet, wallet) for wallet in wallets],
        prior_positions=[
            {"position_id": n, "proxy_wallet": wallet}
            for n, wallet in enumerate(wallets)
        ],
        wallet_feed=[
            feed_line(7, None, "emptied", feed="positions"),
            position_line(8, "failed", size=None),
            position_line(9, "refreshed"),
        ],
        read_requests=[{"request_id": 1, "target": "positions", "event_id": "ignored"}],
    )
    assert rows(
        read_positions(spark, folder.path), "proxy_wallet", "is_new", "row_id"
    ) == [
        ("failed", False, 1),
        ("refreshed", True, 9),
        ("unpolled", False, 3),
    ]


def test_trade_filters_combine(spark, warehouse):
    trades_df = read_trades(
        spark, warehouse, at(days=60), at(days=62), wallet="w", market="y"
    )
    assert rows(trades_df, "transaction_hash") == [("c",)]
    assert set(collect_plan_metrics(trades_df, "Scan", "numFiles")) == {1}
    assert "EqualTo(proxy_wallet,w)" in pushed_filters(trades_df)


@pytest.mark.parametrize(
    ("filters", "expected", "pushed"),
    [
        ({"event_id": "1", "entity_type": "Event"}, "ab", "EqualTo(event_id,1)"),
        ({"author": "ann"}, "ac", "EqualTo(user_address,ann)"),
        ({"parent_id": "a", "start": at()}, "b", "EqualTo(parent_comment_id,a)"),
        ({"end": at(days=60)}, "a", "LessThanOrEqual(created_at,"),
    ],
)
def test_comment_filters_combine(spark, warehouse, filters, expected, pushed):
    comments_df = read_comments(spark, warehouse, **filters)
    assert rows(comments_df, "comment_id") == list(zip(expected))
    assert pushed in pushed_filters(comments_df)


def test_position_filters_combine(spark, warehouse):
    def read_ids(**filters):
        return [
            seq
            for (seq,) in rows(read_positions(spark, warehouse, **filters), "row_id")
        ]

    assert read_ids(wallet="w") == [1, 2] and read_ids(market="x", end=at(hours=1)) == [
        1,
        3,
    ]
    assert (
        read_ids(wallet="w", market="y", start=at()) == [2]
        and read_ids(start=at(hours=1)) == []
    )
    assert "EqualTo(condition_id,y)" in pushed_filters(
        read_positions(spark, warehouse, market="y")
    )


def test_slugs_and_flags_match_exactly(spark, warehouse):
    assert rows(read_slug(spark, warehouse, "s"), "kind", "entity_id") == [
        ("event", "1"),
        ("market", "m"),
    ]
    markets_df = read_slug(spark, warehouse, "S", kind="market")
    assert rows(markets_df, "entity_id") == [
        ("n",)
    ] and "EqualTo(slug,S)" in pushed_filters(markets_df)
    events_df = read_events(spark, warehouse, active=True, closed=False)
    assert rows(events_df, "event_id", "market_id") == [("1", "m")]
    assert rows(read_events(spark, warehouse, event_id="2"), "market_id") == [(None,)]
    assert "EqualTo(active,true)" in pushed_filters(events_df)


def test_missing_table_raises(spark, output_dir):
    with pytest.raises(MissingTableError, match="stored_prices"):
        read_prices(spark, output_dir)
