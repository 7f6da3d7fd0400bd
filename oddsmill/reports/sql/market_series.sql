-- The prices of each market's first outcome.
SELECT m.market_id, ts, price
FROM stored_markets AS m JOIN stored_outcomes ON token_id = clob_token_ids[1]
JOIN stored_prices USING (outcome_id)
