-- One row per line of the price feed.
SELECT *,
    json_type(response) IS NOT DISTINCT FROM 'OBJECT'
        AND coalesce(json_type(response, 'history'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_has_all(
            ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
            json_type(response, '$.history[*].t') || json_type(response, '$.history[*].p')
        ) AS readable,
    fetch_error IS NULL
        AND (payload IS NULL OR readable AND (response ->> 'history') IS NOT NULL) AS succeeded
FROM (SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS response FROM price_feed)
