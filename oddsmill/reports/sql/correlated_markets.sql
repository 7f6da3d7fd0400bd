WITH closes AS (
    SELECT market_id, floor(epoch_ms(ts) / 86400000) AS day, arg_max(price, ts) AS price
    FROM {{market_series}} GROUP BY ALL
), moves AS (
    SELECT market_id, today.day, round(today.price - yesterday.price, 6) AS move, event_ids
    FROM closes AS today JOIN closes AS yesterday USING (market_id)
    JOIN stored_markets USING (market_id)
    WHERE yesterday.day = today.day - 1
)
SELECT a.market_id AS market_a, b.market_id AS market_b, count(*) AS days,
    CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move)
        THEN round(corr(a.move, b.move), 6) END AS correlation
FROM moves AS a JOIN moves AS b USING (day)
WHERE a.market_id < b.market_id AND list_has_any(a.event_ids, b.event_ids)
GROUP BY ALL HAVING count(*) >= 10
