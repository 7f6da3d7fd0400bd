SELECT proxy_wallet, count(ts) AS trades, max(ts) AS last_ts,
    last(transaction_hash ORDER BY ts, transaction_hash) AS last_hash,
    last(side ORDER BY ts, transaction_hash) AS last_side,
    last(price ORDER BY ts, transaction_hash) AS last_price
FROM (SELECT DISTINCT proxy_wallet FROM stored_profiles WHERE proxy_wallet IS NOT NULL)
LEFT JOIN stored_trades USING (proxy_wallet)
GROUP BY proxy_wallet
