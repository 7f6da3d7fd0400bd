SELECT outcome_id, token_id, market_id,
    row_number() OVER (ORDER BY scraped_at DESC, outcome_id) AS queue_position,
    (queue_position - 1) // 1000 AS slice_number,
    CASE WHEN prices_scraped_at IS NULL THEN row_number() OVER (
        PARTITION BY prices_scraped_at IS NULL ORDER BY scraped_at DESC, outcome_id)
    END AS resume_position
FROM stored_outcomes JOIN stored_markets USING (market_id)
