WITH records AS (
    SELECT * FROM {{market_objects}} WHERE kind = 'market' AND readable AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY seq DESC) = 1
)
SELECT market_id, run_id, (n - 1)::INT AS outcome_index, landed_at AS snapshot_at,
    TRY_CAST(text AS DOUBLE) AS price,
    lag(price) OVER (PARTITION BY market_id, n ORDER BY run_id) AS previous_price,
    price - previous_price AS price_change
FROM records, unnest(json_transform(TRY_CAST(item ->> 'outcomePrices' AS JSON), '["VARCHAR"]'))
    WITH ORDINALITY AS t(text, n)
WHERE isfinite(price)
