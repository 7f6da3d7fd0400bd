SELECT event_id, title, last_offset, coalesce(m.markets, 0) AS markets,
    coalesce(m.open_markets, 0) AS open_markets, market_volume, top_market_id,
    coalesce(c.comments, 0) AS comments, coalesce(c.commenters, 0) AS commenters, last_comment_at
FROM stored_events
LEFT JOIN (
    SELECT event_id, count(*) AS markets, count(*) FILTER (NOT closed) AS open_markets,
        sum(volume_num) AS market_volume,
        first(market_id ORDER BY volume_num DESC, market_id) FILTER (volume_num IS NOT NULL)
            AS top_market_id
    FROM {{event_markets}} GROUP BY 1
) AS m USING (event_id)
LEFT JOIN (
    SELECT event_id, count(*) AS comments, count(DISTINCT user_address) AS commenters,
        max(created_at) AS last_comment_at
    FROM stored_comments GROUP BY 1
) AS c USING (event_id)
