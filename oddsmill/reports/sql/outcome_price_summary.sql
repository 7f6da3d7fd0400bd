SELECT outcome_id, market_id, outcome_text, question, count(ts) AS points, min(ts) AS first_ts,
    max(ts) AS last_ts, arg_max(price, ts) AS last_price, min(price) AS low, max(price) AS high,
    max(gap) AS longest_gap_ms
FROM stored_outcomes
LEFT JOIN stored_markets USING (market_id)
LEFT JOIN (
    SELECT *, epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY outcome_id ORDER BY ts) AS gap
    FROM stored_prices
) USING (outcome_id)
GROUP BY ALL
