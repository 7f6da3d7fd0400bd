SELECT event_id, (ts AT TIME ZONE 'UTC')::DATE AS activity_day,
    count(user_address) AS comments, count(DISTINCT user_address) AS commenters,
    count(proxy_wallet) AS trades, count(DISTINCT proxy_wallet) AS traders,
    coalesce(sum(shares * price), 0) AS traded_value
FROM (
    SELECT * FROM {{event_trades}}
    UNION ALL BY NAME
    SELECT event_id, created_at AS ts, user_address FROM stored_comments
        WHERE created_at IS NOT NULL
)
SEMI JOIN stored_events USING (event_id)
GROUP BY ALL
