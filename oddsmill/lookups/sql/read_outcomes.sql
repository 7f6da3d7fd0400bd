WITH found AS (
    SELECT stored_outcomes.*, question, condition_id
    FROM stored_outcomes LEFT JOIN stored_markets USING (market_id)
)
SELECT request_id, found.*
FROM read_requests AS request, found
WHERE target = 'outcomes'
    AND (request.outcome_id IS NULL OR request.outcome_id = found.outcome_id)
    AND (request.token_id IS NULL OR request.token_id = found.token_id)
    AND (request.market_id IS NULL OR request.market_id = found.market_id)
