import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oddsmill.operators.ordered import (
    CHUNK_COLUMN,
    RunningAggregate,
    split_into_chunks,
    row_count,
    running,
)
from oddsmill.reports.profit import compute_cost_basis
from oddsmill.sources.stored import TableReader
from tests.building import at, create_df, trade
from tests.comparing import assert_results_equal, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def lopsided(spark):
    rng = random.Random(2)
    groups = rng.choices(["hot", None, "a", "b", "c"], weights=[20, 10, 1, 1, 1], k=900)
    values = [
        (key, position, rng.choice([None, *range(999)]))
        for position, key in enumerate(groups)
    ]
    return create_df(
        spark, "k STRING, place INT, amount BIGINT", rng.sample(values, len(values))
    )


def test_splits_only_large_groups_into_balanced_chunks(lopsided):
    chunked = split_into_chunks(lopsided, ["k"], ["place"], whole_group_rows=100)
    sizes = rows(chunked.rows.groupBy("k", CHUNK_COLUMN).count(), "count")
    assert sum(size for size, in sizes) == 900 and max(sizes) < (200,)
    assert set(rows(chunked.of_cut_groups, "k")) == {("hot",), (None,)}


@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_functions(lopsided, keys, include_current):
    aggregates = {
        "number": row_count(),
        "total": RunningAggregate(F.sum, F.col("amount")),
        "record": RunningAggregate(F.max, F.col("amount")),
    }
    order = [F.desc("place")]
    frame_end = 0 if include_current else -1
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, frame_end)
    expected_columns = {
        name: agg_fn(value).over(running_window)
        for name, (agg_fn, value) in aggregates.items()
    }
    chunked = running(
        lopsided,
        keys,
        order,
        aggregates,
        include_current=include_current,
        whole_group_rows=100,
    )
    assert_results_equal(chunked, lopsided.withColumns(expected_columns))


@pytest.mark.parametrize("whole_group_rows", [20, 10_000])
def test_cost_basis_matches_sequential_calculation(spark, folder, whole_group_rows):
    rng = random.Random(3)
    # One wallet mostly buys, one repeatedly closes its position, and two trade only one side.
    buy_probability = {
        "saver": 0.7,
        "spender": 0.45,
        "rare": 0.5,
        "buyer": 1,
        "seller": 0,
    }
    trades = [
        trade(
            f"h{number}",
            wallet,
            side=(
                "BUY"
                if rng.random() < buy_probability[wallet]
                else rng.choice(["SELL"] * 9 + ["MERGE"])
            ),
            shares=rng.choice([0.0, 5.0, round(rng.uniform(1, 50), 2)]),
            price=round(rng.random(), 3),
            ts=at(hours=rng.randrange(150)),
        )
        for number, wallet in enumerate(
            rng.choices(list(buy_probability), [40, 40, 1, 5, 5], k=900)
        )
    ]
    states = dict.fromkeys(buy_probability, (0.0, None, 0.0, 0.0))
    for row in sorted(
        trades, key=lambda row: (row["ts"], row["side"], row["transaction_hash"])
    ):
        shares_held, avg_cost, realized_pnl, uncovered_shares = states[
            row["proxy_wallet"]
        ]
        if row["side"] == "BUY" and row["shares"]:
            cost = shares_held * (avg_cost or 0) + row["shares"] * row["price"]
            shares_held += row["shares"]
            avg_cost = cost / shares_held
        elif row["side"] == "SELL":
            shares_sold = min(shares_held, row["shares"])
            shares_held -= shares_sold
            realized_pnl += shares_sold * (row["price"] - (avg_cost or 0))
            uncovered_shares += row["shares"] - shares_sold
        states[row["proxy_wallet"]] = (
            shares_held,
            avg_cost,
            realized_pnl,
            uncovered_shares,
        )

    stored = TableReader(spark, folder.write(stored_trades=trades)).trades
    actual = {
        row[0]: row[2:] for row in rows(compute_cost_basis(stored, whole_group_rows))
    }
    assert actual == {
        wallet: pytest.approx(state, abs=1e-6) for wallet, state in states.items()
    }
