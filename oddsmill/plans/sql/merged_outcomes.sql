-- The outcome table after a load. A new token may get any free id, so it has none here.
WITH listings AS (
    SELECT token_id, market_id, seq, n,
        json_transform(TRY_CAST(item ->> 'outcomes' AS JSON), '["VARCHAR"]')[n] AS text
    FROM {{screened_market_objects}},
        unnest(json_transform(TRY_CAST(item ->> 'clobTokenIds' AS JSON), '["VARCHAR"]'))
            WITH ORDINALITY AS t(token_id, n)
    WHERE kind = 'market' AND reason IS NULL AND token_id IS NOT NULL
), listed AS (
    SELECT token_id, arg_max(market_id, seq) AS last_market,
        first(coalesce(text, '') ORDER BY seq, n) AS first_text
    FROM listings GROUP BY token_id
)
SELECT token_id, outcome_id, coalesce(last_market, market_id) AS market_id,
    coalesce(outcome_text, first_text) AS outcome_text,
    prices_scraped_at, coalesce(prices_count, 0) AS prices_count
FROM stored_outcomes FULL JOIN listed USING (token_id)
