"""Tests for bucket pruning: a lookup scans only the buckets that its keys hash to."""

from pathlib import Path

from oddsmill.sources.buckets import BucketedTable
from tests.building import corrupt_parquet_files
from tests.comparing import rows

NUM_BUCKETS = 32
EDGE_CASE_KEYS_EXPR = (
    r"explode(array('', 'it\'s', 'back\\slash', '${name}', 'é', NULL)) AS name"
)


def test_small_lookup_prunes_unneeded_buckets(spark, tmp_path):
    def create_range_df(*range_args):
        return spark.range(*range_args).selectExpr("concat('h', id) AS name", "id")

    edge_case_df = spark.range(-1, 0).selectExpr(EDGE_CASE_KEYS_EXPR, "id")
    table = BucketedTable(
        str(tmp_path), {"name": "STRING", "id": "BIGINT"}, "name", NUM_BUCKETS
    )
    table = table.with_rows(create_range_df(2000)).with_rows(
        edge_case_df.union(create_range_df(1))
    )
    keys_df = create_range_df(0, 2500, 250).union(edge_case_df)
    with table.matching(keys_df, at_most=NUM_BUCKETS + 1) as matched_df:
        expected = rows(matched_df)
    assert expected == rows(
        keys_df.filter("id < 2000").dropna().union(create_range_df(1))
    )

    key_buckets = rows(keys_df.dropna().selectExpr(f"pmod(hash(name), {NUM_BUCKETS})"))
    files = set(Path(tmp_path).rglob("*.parquet"))
    corrupt_parquet_files(
        files
        - {
            file
            for (bucket,) in key_buckets
            for file in files
            if f"_{bucket:05d}." in file.name
        }
    )
    with table.matching(keys_df, at_most=16) as matched_df:
        assert rows(matched_df) == expected
        plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert f"SelectedBucketsCount: {len(set(key_buckets))} out of {NUM_BUCKETS}" in plan

    corrupt_parquet_files(files)
    with table.matching(keys_df.filter("name IS NULL"), at_most=1) as matched_df:
        assert rows(matched_df) == []
