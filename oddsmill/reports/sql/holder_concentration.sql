WITH holdings AS (
    SELECT asset, proxy_wallet, round(sum(shares), 6) AS holding,
        holding / sum(holding) OVER (PARTITION BY asset) AS part
    FROM {{load_positions}} WHERE shares > 0 GROUP BY asset, proxy_wallet
)
SELECT asset, count(*) AS holders, sum(holding) AS total_shares,
    first(proxy_wallet ORDER BY holding DESC, proxy_wallet) AS top_wallet,
    max(part) AS top_share, sum(part * part) AS concentration
FROM holdings
GROUP BY asset
