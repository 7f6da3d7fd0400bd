WITH found AS (
    SELECT outcome_id, ts, price, token_id, market_id, outcome_text
    FROM stored_prices LEFT JOIN stored_outcomes USING (outcome_id)
)
SELECT request_id, found.*
FROM read_requests AS request, found
WHERE target = 'prices'
    AND (request.outcome_id IS NULL OR request.outcome_id = found.outcome_id)
    AND (request.token_id IS NULL OR request.token_id = found.token_id)
    AND (request.market_id IS NULL OR request.market_id = found.market_id)
    AND (from_ts IS NULL OR from_ts <= ts) AND (to_ts IS NULL OR ts < to_ts)
