-- Each position in the price list of a resolved market.
WITH markets AS (
    SELECT *, TRY_CAST(json_transform(TRY_CAST(outcome_prices AS JSON), '["VARCHAR"]') AS DOUBLE[])
        AS payouts
    FROM stored_markets WHERE closed AND closed_time IS NOT NULL
)
SELECT market_id, closed_time, n - 1 AS place, payout = 1 AS won, clob_token_ids[n] AS token_id
FROM markets, unnest(payouts) WITH ORDINALITY AS t(payout, n)
WHERE len(payouts) > 1 AND len(list_filter(payouts, lambda p: p = 1)) = 1
    AND len(list_filter(payouts, lambda p: p = 0)) = len(payouts) - 1
