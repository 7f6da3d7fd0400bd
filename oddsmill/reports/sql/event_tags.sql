SELECT event_id, tag_id, count(DISTINCT market_id) AS markets
FROM {{event_markets}}, unnest(tag_ids) AS t(tag_id)
WHERE tag_id IS NOT NULL
GROUP BY ALL
