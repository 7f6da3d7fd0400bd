from oddsmill.plans.history import market_history
from tests.building import at, feed_line, market
from tests.comparing import rows

RESULT_COLUMNS = (
    "market_id",
    "version",
    "from_seq",
    "valid_from",
    "valid_to",
    "question",
    "closed",
)


def test_scd2_versions_track_changes_across_incremental_loads(
    spark, folder, output_dir
):
    def build_record(seq, hour, market_id="m", **fields):
        return feed_line(seq, {"id": market_id, **fields}, landed_at=at(hours=hour))

    folder.write(
        stored_markets=[market("m", question="a"), market("idle")],
        market_feed=[
            build_record(1, 1, question="a", bestBid=0.5),
            *[build_record(2, 5, question="b")] * 2,
            build_record(3, 6, question="rejected", endDate="soon"),
            build_record(4, 3, question="a"),
            build_record(5, 7, "new"),
        ],
    )
    initial_history = [
        ("idle", 1, None, at(), None, None, None),
        ("m", 1, None, at(), at(hours=5), "a", None),
        ("m", 2, 2, at(hours=5), at(hours=5), "b", None),
        ("m", 3, 4, at(hours=5), None, "a", None),
        ("new", 1, 5, at(hours=7), None, None, False),
    ]
    for _ in range(2):
        assert (
            rows(market_history(spark, folder.path, output_dir), *RESULT_COLUMNS)
            == initial_history
        )

    folder.write(
        market_feed=[build_record(1, 8), build_record(2, 9, "new", closed=None)]
    )
    assert rows(market_history(spark, folder.path, output_dir), *RESULT_COLUMNS) == [
        *initial_history[:-1],
        ("new", 1, 5, at(hours=7), at(hours=9), None, False),
        ("new", 2, 2, at(hours=9), None, None, None),
    ]
