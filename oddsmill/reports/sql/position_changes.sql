WITH holdings AS (
    SELECT proxy_wallet, run_id AS poll, asset, round(sum(shares), 6) AS holding
    FROM {{polled_positions}} GROUP BY ALL
), refreshes AS (
    SELECT request_key AS proxy_wallet, run_id,
        lag(run_id) OVER (PARTITION BY request_key ORDER BY run_id) AS earlier
    FROM {{successful_position_polls}} QUALIFY earlier IS NOT NULL
)
SELECT proxy_wallet, run_id, asset,
    CASE WHEN a.holding IS NULL THEN 'opened' WHEN b.holding IS NULL THEN 'closed'
        ELSE 'resized' END
        AS change,
    a.holding AS shares_before, b.holding AS shares_after
FROM (SELECT * FROM refreshes JOIN holdings USING (proxy_wallet) WHERE poll = earlier) AS a
FULL JOIN (SELECT * FROM refreshes JOIN holdings USING (proxy_wallet) WHERE poll = run_id) AS b
    USING (proxy_wallet, run_id, asset)
WHERE a.holding IS DISTINCT FROM b.holding
