SELECT read_by, event_id, slug, title, active, featured, closed,
    coalesce(market_ids, []) AS market_ids
FROM stored_events LEFT JOIN (
    SELECT event_id, list(market_id ORDER BY market_id) AS market_ids
    FROM {{event_markets}} GROUP BY 1
) USING (event_id), (VALUES ('open'), ('featured'), ('closed')) AS reads(read_by)
WHERE CASE read_by WHEN 'open' THEN active AND NOT closed WHEN 'featured' THEN featured
    ELSE closed END
