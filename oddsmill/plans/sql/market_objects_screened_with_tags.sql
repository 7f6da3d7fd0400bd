-- The objects of all market records, each with the reason to reject its record, if any, given the
-- table `stored_tags` as well.
WITH objects AS {{market_objects}},
flaws AS (
    SELECT seq, CASE
        WHEN NOT bool_and(readable) THEN 'unreadable'
        WHEN bool_or(id IS NULL) THEN 'missing_id'
        WHEN bool_or(bad_date) THEN 'bad_date'
        WHEN bool_or(kind = 'market'
            AND json_array_length(TRY_CAST(item ->> 'clobTokenIds' AS JSON)) > 0
            AND json_type(TRY_CAST(item ->> 'outcomes' AS JSON)) IS DISTINCT FROM 'ARRAY'
        ) THEN 'bad_outcomes'
    END AS flaw
    FROM objects GROUP BY seq
), carriers AS (
    SELECT seq, kind, slug, id,
        first(id) OVER (PARTITION BY kind, slug ORDER BY seq, place) AS first_id
    FROM objects JOIN flaws USING (seq)
    WHERE flaw IS NULL AND slug IS NOT NULL
        AND NOT (kind = 'event' AND id IN (SELECT event_id FROM stored_events))
        AND NOT (kind = 'tag' AND id IN (SELECT tag_id FROM stored_tags))
), holders AS (
    SELECT 'market' AS kind, slug, list(market_id) AS ids FROM stored_markets GROUP BY slug
    UNION ALL
    SELECT 'event', slug, list(event_id) FROM stored_events GROUP BY slug
    UNION ALL
    SELECT 'tag', slug, list(tag_id) FROM stored_tags GROUP BY slug
), taken AS (
    SELECT DISTINCT seq, 'slug_taken' AS conflict
    FROM carriers LEFT JOIN holders USING (kind, slug)
    WHERE NOT list_contains(coalesce(ids, [first_id]), id)
)
SELECT objects.*, coalesce(flaw, conflict) AS reason
FROM objects JOIN flaws USING (seq) LEFT JOIN taken USING (seq)
