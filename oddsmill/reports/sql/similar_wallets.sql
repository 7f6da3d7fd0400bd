WITH markets AS (
    SELECT *, count(*) OVER (PARTITION BY proxy_wallet) AS size
    FROM (SELECT DISTINCT condition_id, proxy_wallet FROM stored_trades)
    QUALIFY size >= 5
)
SELECT a.proxy_wallet AS wallet_a, b.proxy_wallet AS wallet_b, count(*) AS shared_markets,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM markets AS a JOIN markets AS b USING (condition_id)
WHERE a.proxy_wallet < b.proxy_wallet
GROUP BY 1, 2, a.size, b.size
HAVING jaccard >= 0.5
