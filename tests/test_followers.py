import random
from collections import defaultdict

import pytest

from oddsmill.reports.followers import trade_followers
from tests.building import at, trade
from tests.comparing import rows


def test_followers_match_brute_force_comparison(spark, folder, like_a_cluster):
    rng = random.Random(1)
    trades = [
        trade(
            f"h{i}",
            rng.choice("aaabcdefg"),
            asset=rng.choice("xxxyzw"),
            side=rng.choice(["BUY", "BUY", "SELL", "MERGE"]),
            shares=rng.choice([0.0, 1.0, 1.0, 1.0]),
            ts=at(seconds=30 * rng.randrange(60), milliseconds=rng.choice([0, 0, 1])),
        )
        for i in range(400)
    ]
    eligible_trades = [
        row for row in trades if row["side"] != "MERGE" and row["shares"]
    ]
    lags_by_pair = defaultdict(dict)
    for later in eligible_trades:
        for earlier in sorted(eligible_trades, key=lambda row: row["ts"]):
            lag = (later["ts"] - earlier["ts"]).total_seconds()
            pair = later["proxy_wallet"], earlier["proxy_wallet"]
            if (
                0 < lag <= 120
                and len(set(pair)) == 2
                and all(later[key] == earlier[key] for key in ("asset", "side"))
            ):
                lags_by_pair[pair][later["transaction_hash"], later["asset"]] = lag
    expected = []
    for pair, lags in sorted(lags_by_pair.items()):
        assets = {asset for _, asset in lags}
        total_trades = sum(row["proxy_wallet"] == pair[0] for row in eligible_trades)
        if len(assets) >= 3:
            mean_lag = pytest.approx(sum(lags.values()) / len(lags))
            expected.append(
                (*pair, len(lags), len(assets), mean_lag, len(lags) / total_trades)
            )
    assert 5 < len(expected) < len(lags_by_pair)
    assert rows(trade_followers(spark, folder.write(stored_trades=trades))) == expected
