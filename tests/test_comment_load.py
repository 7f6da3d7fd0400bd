from oddsmill.functions.times import DEFAULT_RUN_TIME
from oddsmill.plans.comment_rules import QUARANTINE
from oddsmill.plans.comments import (
    advance_comment_checkpoints,
    comment_rejects,
    load_comments,
)
from oddsmill.plans.orphans import retry_orphan_comments
from oddsmill.sources.tables import COMMENTS, PROFILES, REACTIONS
from tests.building import (
    BASE_TIME,
    at,
    comment,
    comment_line,
    event,
    feed_line,
    profile,
    read_published_table,
)
from tests.comparing import rows


def author(address, wallet=None, **fields):
    return {"baseAddress": address, "proxyWallet": wallet, **fields}


def reaction(reaction_id, reaction_type="HEART", user="bob"):
    return {"id": reaction_id, "reactionType": reaction_type, "userAddress": user}


def test_load_upserts_comments_and_reactions_and_inserts_new_profiles(
    spark, folder, output_dir
):
    existing_reactions = [
        {"reaction_id": reaction_id, "reaction_type": "OLD", "user_address": "cy"}
        for reaction_id in "pq"
    ]
    incomplete_reactions = [reaction(""), reaction("s", None), reaction("t", user="")]
    folder.write(
        stored_events=[event("1")],
        stored_profiles=[profile("ann", user_name="Ann")],
        stored_comments=[
            comment(
                "old",
                "root",
                reply_address="cy",
                report_count=4,
                reactions=existing_reactions,
            )
        ],
        comment_feed=[
            comment_line(
                1,
                "old",
                "",
                replyAddress=None,
                reportCount=None,
                reactions=[reaction("p")],
            ),
            comment_line(
                2,
                "new",
                "old",
                replyAddress="ann",
                reactionCount=2,
                profile=author("bob"),
            ),
            comment_line(
                3, "new", profile=author("bob", name="Late"), reactions=[reaction("r")]
            ),
            comment_line(
                4,
                "new",
                None,
                body="",
                userAddress="ignored",
                createdAt="2025-01-02",
                profile=author("ann", name="Renamed"),
                reactions=[
                    reaction("r", "A"),
                    reaction("r", "B"),
                    *incomplete_reactions,
                ],
            ),
        ],
    )
    comments_df = load_comments(spark, folder.path, output_dir)

    now = DEFAULT_RUN_TIME
    assert rows(comments_df.drop("event_id")) == [
        ("new", "old", "ann", "ann", "", 2, 0, at(days=1), now, now),
        ("old", "root", "ann", None, "text", 0, 4, now, now, BASE_TIME),
    ]
    assert rows(
        read_published_table(spark, output_dir, PROFILES),
        "address",
        "user_name",
        "is_mod",
    ) == [
        ("ann", "Ann", False),
        ("bob", None, False),
    ]
    assert rows(read_published_table(spark, output_dir, REACTIONS)) == [
        ("p", "old", "HEART", "bob"),
        ("q", "old", "OLD", "cy"),
        ("r", "new", "B", "bob"),
    ]


def test_rejected_records_report_first_applicable_reason(spark, folder):
    cases = [
        (comment_line(1, "a", reactionCount="many"), "unreadable"),
        (comment_line(2, "b", profile=None, createdAt="soon"), "bad_field"),
        (comment_line(3, "b", parentEntityType="Series"), "bad_field"),
        (
            comment_line(4, "b", updatedAt="soon", profile=author("early", "free")),
            "bad_date",
        ),
        (comment_line(5, "c", profile=author("bob", "known")), "wallet_taken"),
        (comment_line(6, "d", profile=author("ann", "free")), None),
        (comment_line(7, "e", profile=author("cy", "free")), None),
        (comment_line(8, "f", profile=author("Cy", "free")), "wallet_taken"),
        (comment_line(9, "g", "f"), "orphan"),
        (comment_line(10, "h", "g"), "orphan"),
        (comment_line(11, "own parent", "own parent"), "orphan"),
        (comment_line(12, "loop 1", "loop 2"), "orphan"),
        (comment_line(13, "loop 2", "loop 1"), "orphan"),
        (comment_line(14, "early reply", "late parent"), None),
        (comment_line(15, "late parent", "nowhere"), "orphan"),
        (comment_line(16, "late parent", "stored"), None),
        (comment_line(17, "stored", "stored"), None),
    ]
    folder.write(
        stored_events=[event("1")],
        stored_profiles=[profile("ann", "known")],
        stored_comments=[comment("stored")],
        comment_feed=[record for record, _ in cases] * 2,
    )
    assert rows(comment_rejects(spark, folder.path), "seq", "reason") == [
        (record["seq"], reason) for record, reason in cases if reason
    ]


def test_checkpoints_advance_only_past_eligible_records(spark, folder, output_dir):
    folder.write(
        stored_events=[
            event("1", last_offset=5, total_fetched=9),
            event(" -2ab"),
            event("3", last_offset=8),
            event("draft-4"),
        ],
        comment_feed=[
            comment_line(4, "read before"),
            comment_line(5, "due"),
            comment_line(7, "rejected", body=None),
            comment_line(0, "odd id", event=" -2ab"),
            feed_line(8, None, "3"),
            feed_line(9, None, "3", fetch_error="timeout"),
            comment_line(10, "no number", event="draft-4"),
            comment_line(11, "no event", event="5"),
        ],
    )
    checkpoints_df = advance_comment_checkpoints(spark, folder.path, output_dir)
    assert rows(checkpoints_df.drop("last_scraped_at")) == [
        (" -2ab", 0, 1, 1, 1),
        ("1", 5, 2, 8, 1),
        ("3", 8, 0, 8, None),
        ("draft-4", 0, 0, None, None),
    ]

    rerun_df = advance_comment_checkpoints(
        spark, folder.path, output_dir, run_time=at(days=200)
    )
    assert rows(rerun_df, "fetched") == [(0,)] * 4
    assert rows(read_published_table(spark, output_dir, COMMENTS), "comment_id") == [
        ("due",),
        ("odd id",),
    ]


def test_retry_loads_orphans_after_parent_arrives(spark, folder, output_dir):
    replies = [comment_line(*args) for args in zip(range(1, 6), "bcyst", "abxaa")]
    first_batch = [*replies, comment_line(6, "t", body="accepted later")]
    load_comments(
        spark,
        folder.write(stored_events=[event("1")], comment_feed=first_batch),
        output_dir,
    )
    # Sequence numbers restart at 1 in the second batch.
    second_batch = [
        comment_line(1, "c", "b", body="edit"),
        comment_line(2, "a"),
        comment_line(3, "s", body="new"),
    ]
    folder.write(comment_feed=[record | {"page_offset": 50} for record in second_batch])
    load_comments(spark, folder.path, output_dir)

    columns = "load_no", "seq", "comment_id", "result", "body"
    assert rows(retry_orphan_comments(spark, output_dir), *columns) == [
        (1, 1, "b", "loaded", "text"),
        (1, 2, "c", "loaded", "edit"),
        (1, 3, "y", "orphan", None),
        (1, 4, "s", "superseded", "new"),
        (1, 5, "t", "superseded", "accepted later"),
        (2, 1, "c", "loaded", "edit"),
    ]
    assert rows(retry_orphan_comments(spark, output_dir), *columns) == [
        (1, 3, "y", "orphan", None)
    ]
    assert rows(
        read_published_table(spark, output_dir, QUARANTINE), "entity_id"
    ) == list(zip("sty"))
