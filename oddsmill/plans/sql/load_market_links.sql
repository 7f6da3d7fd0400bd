SELECT kind, market_id, linked_id, bool_and(is_fed) AS is_new
FROM (
    SELECT kind, market_id, id AS linked_id, true AS is_fed
    FROM {{screened_market_objects}} WHERE kind <> 'market' AND reason IS NULL
    UNION ALL SELECT 'event', market_id, unnest(event_ids), false FROM stored_markets
    UNION ALL SELECT 'tag', market_id, unnest(tag_ids), false FROM stored_markets
)
WHERE linked_id IS NOT NULL
GROUP BY ALL
