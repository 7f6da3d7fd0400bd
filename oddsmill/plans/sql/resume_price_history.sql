SELECT outcome_id, token_id,
    CASE loaded WHEN true THEN 'loaded' WHEN false THEN 'failed' ELSE 'not_polled' END AS result,
    prices_scraped_at, prices_count, inserted, last_ts, last_price
FROM {{priced_outcomes}}
WHERE was_pending
