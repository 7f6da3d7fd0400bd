SELECT asset, (ts AT TIME ZONE 'UTC')::DATE AS trade_day,
    first(price ORDER BY ts, transaction_hash) AS open_price, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, transaction_hash) AS close_price,
    count(*) AS trades, count(DISTINCT proxy_wallet) AS wallets, sum(t.shares) AS shares,
    sum(t.shares * price) AS traded_value, sum(t.shares * price) / sum(t.shares) AS mean_price
FROM stored_trades AS t
WHERE t.shares > 0
GROUP BY ALL
