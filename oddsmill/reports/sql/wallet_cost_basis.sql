WITH RECURSIVE steps AS MATERIALIZED (
    SELECT proxy_wallet, asset, side = 'BUY' AS buy, shares, price,
        row_number() OVER (PARTITION BY proxy_wallet, asset ORDER BY ts, side, transaction_hash)
            AS n
    FROM stored_trades WHERE side IN ('BUY', 'SELL') AND shares > 0
), states(proxy_wallet, asset, done, held, average, realized, uncovered) AS (
    SELECT DISTINCT proxy_wallet, asset, 0::BIGINT, 0::DOUBLE, NULL::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM steps
    UNION ALL
    SELECT s.proxy_wallet, s.asset, n,
        if(buy, held + shares, held - least(held, shares)),
        if(buy, (held * coalesce(average, 0) + shares * price) / (held + shares), average),
        realized + if(buy, 0, least(held, shares) * (price - coalesce(average, 0))),
        uncovered + if(buy, 0, shares - least(held, shares))
    FROM states AS s
    JOIN steps ON steps.proxy_wallet = s.proxy_wallet AND steps.asset = s.asset AND n = done + 1
)
SELECT proxy_wallet, asset, round(held, 6) AS held_shares, average AS avg_price,
    round(realized, 6) AS realized_pnl, round(uncovered, 6) AS uncovered_shares
FROM states
QUALIFY row_number() OVER (PARTITION BY proxy_wallet, asset ORDER BY done DESC) = 1
