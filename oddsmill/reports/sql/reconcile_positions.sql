SELECT proxy_wallet, asset, round(reported, 6) AS position_shares, coalesce(n, 0) AS trades,
    round(coalesce(net, 0), 6) AS traded_shares,
    round(reported - coalesce(net, 0), 6) AS difference,
    CASE WHEN n IS NULL THEN 'no_trades' WHEN difference = 0 THEN 'match' ELSE 'mismatch' END
        AS result
FROM (SELECT proxy_wallet, asset, sum(shares) AS reported FROM {{load_positions}} GROUP BY ALL)
LEFT JOIN (
    SELECT proxy_wallet, asset, count(*) AS n, sum(if(side = 'BUY', shares, -shares)) AS net
    FROM {{load_trades}} WHERE side IN ('BUY', 'SELL') GROUP BY ALL
) USING (proxy_wallet, asset)
