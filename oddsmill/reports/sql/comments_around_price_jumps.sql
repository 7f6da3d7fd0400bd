WITH closes AS (
    SELECT market_id, max(ts) AS jump_at, arg_max(price, ts) AS price
    FROM {{market_series}} GROUP BY market_id, floor(epoch_ms(ts) / 3600000)
), jumps AS (
    SELECT *, round(price - lag(price) OVER series, 6) AS price_change FROM closes
    WINDOW series AS (PARTITION BY market_id ORDER BY jump_at)
    QUALIFY abs(price_change) >= 0.1 AND lag(jump_at) OVER series >= jump_at - INTERVAL 24 HOURS
)
SELECT jumps.*,
    count(*) FILTER (c.created_at < jump_at) AS comments_before,
    count(*) FILTER (c.created_at >= jump_at) AS comments_after,
    count(DISTINCT user_address) FILTER (c.created_at >= jump_at) AS commenters_after
FROM jumps JOIN stored_markets USING (market_id)
LEFT JOIN stored_comments AS c ON list_contains(event_ids, c.event_id)
    AND abs(epoch_ms(c.created_at) - epoch_ms(jump_at)) <= 86400000
GROUP BY ALL
