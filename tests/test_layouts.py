"""Test that table layouts enable data skipping for selective reads."""

import pytest

from oddsmill.lookups.comments import read_comments
from oddsmill.lookups.prices import read_outcomes
from oddsmill.lookups.wallets import read_trades
from oddsmill.sources import layouts
from oddsmill.sources.layouts import z_order_value
from oddsmill.sources.tables import COMMENTS, OUTCOMES, TRADES
from oddsmill.sources.warehouse import Warehouse, append
from tests.building import Folder
from tests.comparing import collect_plan_metrics, rows

NUM_ROWS = 64_000


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Publish one day of synthetic rows with a many-to-many relationship between lookup keys."""
    root = tmp_path_factory.mktemp("layouts")
    columns_by_expr = {
        "string(id % 500)": ("proxy_wallet", "user_address"),
        "string(id % 499)": ("condition_id", "event_id", "market_id"),
        "string(id)": ("transaction_hash", "comment_id", "token_id", "outcome_id"),
        "timestamp_seconds(id)": ("ts", "created_at"),
    }
    source_df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        *(
            f"{expr} AS {column}"
            for expr, columns in columns_by_expr.items()
            for column in columns
        )
    )
    snapshot = Warehouse(
        spark, str(root / "output"), Folder(root / "input").path
    ).snapshot()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layouts, "LOOKUP_GROUP_ROWS", 1000)
        snapshot.publish(
            append(table, table.completed(source_df))
            for table in (TRADES, COMMENTS, OUTCOMES)
        )
    return snapshot.warehouse.root


def test_z_order_value_interleaves_hash_bits(spark):
    hashed_df = spark.range(50).selectExpr(
        "id", "-id AS other", "xxhash64(id) one", "xxhash64(-id) two"
    )
    for hash1, hash2, z_value in rows(
        hashed_df.select("one", "two", z_order_value("id", "other"))
    ):
        assert f"{z_value:030b}" == "".join(
            map("".join, zip(*(f"{h % 2**15:015b}" for h in (hash1, hash2))))
        )


@pytest.mark.parametrize(
    ("read", "key", "matches"),
    [
        (read_trades, "wallet", 128),
        (read_trades, "market", 128),
        (read_trades, "transaction_hash", 1),
        (read_comments, "event_id", 128),
        (read_comments, "author", 128),
        (read_outcomes, "market_id", 128),
        (read_outcomes, "token_id", 1),
    ],
)
def test_lookup_by_either_key_skips_most_row_groups(
    spark, warehouse, read, key, matches
):
    result_df = read(spark, warehouse, **{key: "321"})
    assert result_df.count() == matches
    assert sum(collect_plan_metrics(result_df, "Scan", "numOutputRows")) <= NUM_ROWS / 4
