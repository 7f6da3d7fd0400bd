SELECT outcome_id, ts, price, token_id, market_id, outcome_text
FROM stored_prices LEFT JOIN stored_outcomes USING (outcome_id)
WHERE ts BETWEEN {{default_run_time}} - INTERVAL 720 HOURS AND {{default_run_time}}
