"""Test loads and streams on random feeds with frequent ID, slug, wallet and parent collisions."""

import json
import random

import pytest

from oddsmill.definitions import definition
from oddsmill.jobs import JOBS
from oddsmill.sources.feeds import FEEDS
from tests import building as make
from tests.building import ABSENT, BASE_TIME, at
from tests.comparing import assert_results_equal, sql_result

NUM_BATCHES = 3
# Maps each streaming job to the SQL definition its final output must match.
STREAMS = {
    "stream_markets": "load_markets",
    "stream_comments": "load_comments",
    "stream_prices": "new_prices",
    "stream_positions": "load_positions",
}


class RandomFeedGenerator(random.Random):
    def name(self, prefix, cardinality):
        return f"{prefix}{self.randrange(cardinality)}"

    def maybe(self, *values):
        return self.choice([ABSENT, None, *values, *values])

    def mostly(self, common_value, rare_value):
        return rare_value if self.random() < 0.03 else common_value

    def some(self, make_item):
        return [make_item() for _ in range(self.randrange(4))]

    def date(self):
        return self.mostly(
            self.maybe("", "2025-01-02", "2025-01-02 03:04:05.6789+02:00"), "soon"
        )

    def nested(self):
        ids = {"id": self.name("", 60), "slug": self.maybe(self.name("s", 400))}
        values = dict.fromkeys(("title", "label"), self.maybe("a", "b"))
        return ids | values | {"closed": self.maybe(True), "createdAt": self.date()}

    def market_line(self, seq):
        payload = {
            "id": self.mostly(self.name("m", 120), None),
            "slug": self.maybe(self.name("s", 200)),
            "question": self.maybe(self.name("q", 9)),
            "closed": self.maybe(True, False),
            "volumeNum": self.maybe(self.randrange(9)),
            "endDate": self.date(),
            "clobTokenIds": self.maybe(
                json.dumps(self.some(lambda: self.name("t", 150)))
            ),
            "outcomes": self.mostly('["Yes", null]', None),
            "events": self.maybe(self.some(self.nested)),
            "tags": self.maybe(self.some(self.nested)),
        }
        return make.feed_line(seq, payload)

    def reaction(self):
        return {
            "id": self.name("r", 80),
            "reactionType": self.maybe("A", "B"),
            "userAddress": "u",
        }

    def comment_line(self, seq):
        wallet = self.maybe(self.name("w", 500))
        return make.comment_line(
            seq,
            self.name("c", 250),
            self.choice([self.name("c", 260)] * 14 + [ABSENT, ""]),
            event=self.name("", 8),
            body=self.mostly(self.name("text ", 99), None),
            reactionCount=self.maybe(1, 2, 3),
            updatedAt=self.date(),
            profile={"baseAddress": self.name("u", 150), "proxyWallet": wallet},
            reactions=self.maybe(self.some(self.reaction)),
        )

    def point(self):
        epoch_seconds = BASE_TIME.timestamp() + self.randrange(16) / 4
        return self.mostly(epoch_seconds, 0), self.maybe(0, 0.25, 0.75)

    def price_line(self, seq):
        error = self.mostly(None, "timeout")
        return make.price_line(
            seq, self.name("t", 30), *self.some(self.point), fetch_error=error
        )

    def position_line(self, seq):
        size = self.mostly(self.randrange(-1, 4), None)
        return make.position_line(seq, self.name("w", 25), self.randrange(4), size=size)

    def trade_line(self, seq):
        fields = {
            "transactionHash": self.name("h", 200),
            "side": self.mostly("BUY", "MERGE"),
        }
        page = 2 * self.randrange(4)
        return make.trade_line(
            seq, self.name("w", 25), self.randrange(60), page, 2, **fields
        )


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory):
    rng = RandomFeedGenerator(10)

    def build_feed(make_line, start_seq=0):
        lines = [make_line(seq) for seq in range(start_seq, start_seq + 400)]
        return lines + lines[::7]

    return make.Folder(tmp_path_factory.mktemp("conflicts") / "input").write(
        market_feed=build_feed(rng.market_line),
        comment_feed=build_feed(rng.comment_line),
        price_feed=build_feed(rng.price_line),
        wallet_feed=build_feed(rng.position_line)
        + build_feed(rng.trade_line, start_seq=400),
        stored_markets=[
            make.market(f"m{n}", slug=rng.name("s", 200)) for n in range(40)
        ],
        stored_events=[
            make.event(str(n), slug=f"s{n}", last_offset=5 * n) for n in range(1, 20)
        ],
        stored_outcomes=[make.outcome(n, f"t{n}") for n in range(25)],
        stored_prices=[make.price(n, at(seconds=1), 0.5) for n in range(25)],
        stored_profiles=[make.profile(f"u{n}", f"w{n}") for n in range(22)],
        stored_comments=[make.comment(f"c{n}") for n in range(6)],
        stored_trades=[
            make.trade(f"h{n}", f"w{n}", ts=at(hours=n % 8)) for n in range(20)
        ],
    )


@pytest.fixture(scope="module")
def results(spark, input_dir, tmp_path_factory, start_ahead):
    work_dir = tmp_path_factory.mktemp("streams")
    for feed in FEEDS:
        feed.land(feed.read(spark, input_dir).repartition(NUM_BATCHES), str(work_dir))

    def run_job(name):
        if name in STREAMS:
            dirs = str(work_dir), str(work_dir / name), input_dir
            return JOBS[name](spark, *dirs, files_per_batch=1)
        return JOBS[name](spark, input_dir)

    return start_ahead(run_job)


@pytest.mark.parametrize("name", [*STREAMS])
def test_job_matches_sql_definition_with_key_conflicts(input_dir, results, name):
    result_df = results[name].result()
    expected = sql_result(input_dir, definition(STREAMS.get(name, name)))
    assert expected.num_rows > 10
    assert_results_equal(result_df, expected.select(result_df.columns))
