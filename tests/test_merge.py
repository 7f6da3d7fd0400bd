from itertools import product

from pyspark.sql import functions as F

from oddsmill.operators.constraints import find_conflicting_claims
from oddsmill.operators.joins import skew_join
from oddsmill.operators.merge import (
    upsert_earliest,
    insert_if_absent,
    generate_surrogate_ids,
    patch_rows,
)
from tests.building import create_df
from tests.comparing import rows


def test_patch_rows_matches_sequential_updates(spark):
    stored, updates, expected = [], [], []
    histories = product(
        ["no row", None, "old"], *[["absent", None, name] for name in "ab"]
    )
    for key, (initial, *update_values) in enumerate(histories):
        if initial != "no row":
            stored.append((key, initial, initial, initial))
        plain, flag = (None, "default") if initial == "no row" else (initial, initial)
        for seq, value in enumerate(update_values):
            null_columns = ["plain", "flag"] if value is None else []
            if value != "absent":
                plain = flag = value
            latest = None if value == "absent" else value
            updates.append((key, -5 + seq, latest, latest, latest, null_columns))
        expected.append((key, plain, flag, latest))

    columns = "plain STRING, flag STRING, forced STRING"
    patched = patch_rows(
        create_df(spark, f"id INT, {columns}", stored),
        create_df(
            spark,
            f"id INT, seq BIGINT, {columns}, null_columns ARRAY<STRING>",
            updates[::-1],
        ),
        "id",
        ["seq"],
        always=["forced"],
        defaults={"flag": "'default'"},
    )
    assert rows(patched) == expected


def test_insert_if_absent_keeps_first_write_regardless_of_batching(spark):
    incoming = create_df(
        spark, "id INT, seq BIGINT", [(seq % 4, seq) for seq in range(10, 0, -1)]
    )
    stored = create_df(spark, "id INT, seq BIGINT", [(0, None)])
    single_batch = insert_if_absent(stored, incoming, ["id"], ["seq"])
    first_batch = insert_if_absent(stored, incoming.filter("seq < 3"), ["id"], ["seq"])
    second_batch = insert_if_absent(
        stored.union(first_batch), incoming, ["id"], ["seq"]
    )
    assert (
        rows(single_batch)
        == rows(first_batch.union(second_batch))
        == [(1, 1), (2, 2), (3, 3)]
    )


def test_late_arriving_earlier_row_replaces_stored_row_unless_final(spark):
    stored = create_df(
        spark, "id STRING, seq BIGINT", [("final", None), ("later", 9), ("same", 5)]
    )
    incoming = create_df(
        spark,
        "id STRING, seq BIGINT",
        product(["final", "later", "same", "new"], [5, 6]),
    )
    upserts = upsert_earliest(stored, incoming, ["id"], ["seq"])
    assert rows(upserts) == [("later", 5, True), ("new", 5, False)]


def test_surrogate_ids_are_unused_unique_and_deterministic(spark):
    tokens = spark.range(5000).selectExpr("string(id) AS token")
    stored = create_df(spark, "id BIGINT", [(-3,), (700,)])
    ids, repartitioned_ids = (
        dict(rows(df.withColumn("id", generate_surrogate_ids("token", stored))))
        for df in (tokens, tokens.repartition(3))
    )
    assert ids == repartitioned_ids
    assert len(set(ids.values())) == 5000 and min(ids.values()) > 700


def test_unique_key_conflicts_favor_stored_owner_then_earliest_claim(spark):
    claim_schema = "key_name STRING, key_value STRING, owner STRING"
    stored = create_df(
        spark, claim_schema, [("slug", "held", "a"), ("slug", "held", "b")]
    )
    incoming = [
        ("slug", "held", "c", 1, 0),
        ("slug", "held", "b", 2, 0),
        ("slug", "held", "a", 3, 0),
        ("slug", "free", "d", 4, 1),
        ("slug", "free", "e", 4, 0),
        ("slug", "free", "e", 5, 0),
        ("wallet", "held", "c", 6, 0),
    ]
    conflicts = find_conflicting_claims(
        create_df(spark, f"{claim_schema}, seq BIGINT, position INT", incoming), stored
    )
    assert rows(conflicts, "seq", "owner") == [(1, "c"), (4, "d")]


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, like_a_cluster
):
    numbers = spark.range(0, 200_000, numPartitions=8)
    facts = numbers.selectExpr("IF(id % 3 = 0, 0, id % 999) AS k", "id")
    max_ids = facts.groupBy("k").agg(F.max("id").alias("highest"))
    result = (
        skew_join(facts, max_ids, ["k"], "left")
        .groupBy("k")
        .agg(F.expr("min(highest - id)"))
    )
    assert {gap for _, gap in result.collect()} == {0}
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
