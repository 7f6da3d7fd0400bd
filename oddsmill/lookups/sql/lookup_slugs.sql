WITH requests(kind, slug) AS (
    SELECT 'market', slug FROM stored_trades
    UNION SELECT 'event', event_slug FROM stored_trades
    UNION SELECT 'tag', unnest(['politics', 'sports', 'Sports'])
), carriers(kind, slug, entity_id, title) AS (
    SELECT 'market', slug, market_id, question FROM {{load_markets}}
    UNION ALL SELECT 'event', slug, event_id, title FROM {{load_events}}
    UNION ALL SELECT 'tag', slug, tag_id, label FROM {{load_tags}}
)
SELECT * FROM requests LEFT JOIN carriers USING (kind, slug)
