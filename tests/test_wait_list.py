"""Orphan replies are buffered until their parents arrive, adding no work to unrelated batches."""

import random
from pathlib import Path

import pytest

from oddsmill.plans.comments import load_comments
from oddsmill.sources.feeds import COMMENT_FEED
from oddsmill.sources.tables import quarantine_table
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.comments import stream_comments
from oddsmill.streaming.waiting import AWAITED_PARENTS
from tests.building import (
    ABSENT,
    comment_line,
    event,
    read_published_table,
    corrupt_parquet_files,
)
from tests.comparing import assert_results_equal, rows

QUARANTINE = quarantine_table(COMMENT_FEED)


@pytest.fixture
def stream(spark, folder, output_dir):
    folder.write(stored_events=[event("1")])
    return lambda *batches: stream_comments(
        spark, folder.land("comments", *batches), output_dir, files_per_batch=1
    )


def test_unrelated_batch_does_not_read_or_rewrite_existing_orphans(
    spark, output_dir, stream
):
    stream([comment_line(seq, f"old{seq}", f"lost{seq}") for seq in range(20)])
    for table in ("waiting_records", "streamed_comments"):
        corrupt_parquet_files(Path(output_dir, "tables", table).rglob("*.parquet"))
    comments = stream(
        [comment_line(30, "a"), comment_line(31, "b", "a"), comment_line(32, "c", "x")]
    )

    assert rows(comments, "comment_id") == [("a",), ("b",)]
    snapshot = Warehouse(spark, output_dir).snapshot()
    for table in (AWAITED_PARENTS, QUARANTINE):
        assert rows(snapshot.written_after(1, table), "seq") == [(32,)]
        assert snapshot.read(table).count() == 21


def test_parent_from_batch_load_resolves_deep_reply_chain(
    spark, folder, output_dir, stream
):
    chain = [
        comment_line(depth, f"c{depth}", f"c{depth - 1}") for depth in range(1, 150)
    ]
    assert stream(chain[:70] + chain[71:]).count() == 0
    load_comments(
        spark, folder.write(comment_feed=[comment_line(200, "c0")]), output_dir
    )
    assert stream([chain[70]]).count() == 150
    assert [
        read_published_table(spark, output_dir, table).count()
        for table in (AWAITED_PARENTS, QUARANTINE)
    ] == [0, 0]


def test_out_of_order_edits_with_multiple_parents_match_batch_load(
    spark, folder, output_dir, stream, tmp_path
):
    rng = random.Random(3)
    lines = [
        comment_line(
            seq,
            f"c{rng.randrange(90)}",
            f"c{rng.randrange(100)}" if rng.random() < 0.93 else ABSENT,
            body=f"edit {seq}",
            reactionCount=rng.choice([seq, ABSENT]),
        )
        for seq in range(130)
    ]
    shuffled_lines = rng.sample(lines + lines[:20], 150)
    comments = stream(shuffled_lines[:50], shuffled_lines[50:100], shuffled_lines[100:])
    expected = load_comments(
        spark, folder.write(comment_feed=lines), str(tmp_path / "loaded")
    )
    assert_results_equal(comments, expected.select(*comments.columns))
    orphans = rows(
        read_published_table(spark, str(tmp_path / "loaded"), QUARANTINE), "seq"
    )
    assert 20 < len(orphans) < 110
    for table in (AWAITED_PARENTS, QUARANTINE):
        assert rows(read_published_table(spark, output_dir, table), "seq") == orphans
