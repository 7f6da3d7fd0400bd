SELECT outcome_id, ts, price, token_id, market_id,
    coalesce(closed_time, {{default_run_time}}) AS range_end
FROM stored_prices JOIN stored_outcomes USING (outcome_id)
LEFT JOIN stored_markets USING (market_id)
WHERE ts >= range_end - INTERVAL 168 HOURS AND ts < range_end
