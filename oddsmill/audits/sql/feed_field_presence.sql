WITH records AS (
    SELECT DISTINCT feed, run_id, seq, TRY_CAST(payload AS JSON) AS item
    FROM (
        SELECT 'markets' AS feed, * FROM market_feed
        UNION ALL BY NAME SELECT 'comments' AS feed, * FROM comment_feed
        UNION ALL BY NAME SELECT 'prices' AS feed, * FROM price_feed
        UNION ALL BY NAME SELECT * FROM wallet_feed
    )
    WHERE fetch_error IS NULL AND json_type(item) = 'OBJECT'
), seen AS (
    SELECT DISTINCT feed, payload_key,
        '/' || replace(replace(payload_key, '~', '~0'), '/', '~1') AS pointer
    FROM records, unnest(json_keys(item)) AS t(payload_key)
)
SELECT feed, run_id, payload_key,
    count(*) FILTER (json_type(item, pointer) <> 'NULL') AS with_value,
    count(*) FILTER (json_type(item, pointer) = 'NULL') AS explicit_null,
    count(*) FILTER (json_type(item, pointer) IS NULL) AS absent
FROM records JOIN seen USING (feed)
GROUP BY ALL
