WITH used AS (
    SELECT *, epoch_ms(ts) AS ms, count(*) OVER (PARTITION BY proxy_wallet) AS own_trades
    FROM stored_trades WHERE side IN ('BUY', 'SELL') AND shares > 0
), followings AS (
    SELECT later.transaction_hash, later.proxy_wallet AS follower, earlier.proxy_wallet AS leader,
        asset, later.own_trades, min(later.ms - earlier.ms) / 1000 AS lag_seconds
    FROM used AS later JOIN used AS earlier USING (asset, side)
    WHERE later.proxy_wallet != earlier.proxy_wallet AND later.ms - earlier.ms BETWEEN 1 AND 120000
    GROUP BY ALL
)
SELECT follower, leader, count(*) AS followed_trades, count(DISTINCT asset) AS assets,
    avg(lag_seconds) AS mean_lag_seconds, count(*) / own_trades AS followed_share
FROM followings GROUP BY follower, leader, own_trades HAVING assets >= 3
