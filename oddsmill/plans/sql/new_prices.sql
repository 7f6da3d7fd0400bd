-- The prices that a load inserts.
SELECT outcome_id, ts, first(price ORDER BY seq, place) AS price
FROM {{price_points}} ANTI JOIN stored_prices USING (outcome_id, ts)
GROUP BY outcome_id, ts
