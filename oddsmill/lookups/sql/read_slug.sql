WITH stored_tags AS (FROM prior_tags),
accepted AS MATERIALIZED (FROM {{market_objects_screened_with_tags}} WHERE reason IS NULL),
sightings(kind, entity_id, seq, place, slug, title, has_slug, has_title) AS (
    SELECT 'market', market_id, NULL::BIGINT, 0, slug, question, true, true FROM stored_markets
    UNION ALL SELECT 'event', event_id, NULL, 0, slug, title, true, true FROM stored_events
    UNION ALL SELECT 'tag', tag_id, NULL, 0, slug, label, true, true FROM stored_tags
    UNION ALL
    SELECT kind, id, seq, place, slug,
        item ->> CASE kind WHEN 'market' THEN 'question' WHEN 'event' THEN 'title' ELSE 'label' END,
        json_exists(item, 'slug'), json_exists(item, 'question')
    FROM accepted
), found AS (
    SELECT kind, entity_id, last(slug ORDER BY seq NULLS FIRST) FILTER (has_slug) AS slug,
        last(title ORDER BY seq NULLS FIRST) FILTER (has_title) AS title
    FROM sightings WHERE kind = 'market' GROUP BY ALL
    UNION ALL
    SELECT kind, entity_id, first(slug ORDER BY seq NULLS FIRST, place),
        first(title ORDER BY seq NULLS FIRST, place)
    FROM sightings WHERE kind != 'market' GROUP BY ALL
)
SELECT request_id, found.*
FROM read_requests AS request JOIN found ON request.slug = found.slug
WHERE target = 'slug' AND (request.kind IS NULL OR request.kind = found.kind)
