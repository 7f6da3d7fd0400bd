-- Each outcome of a resolved market with its last price a day before closing.
SELECT cases.market_id, closed_time, place, won, arg_max(price, ts) AS forecast
FROM {{resolved_tokens}} AS cases
JOIN stored_outcomes USING (token_id) JOIN stored_prices USING (outcome_id)
WHERE ts <= closed_time - INTERVAL 24 HOURS
GROUP BY ALL
