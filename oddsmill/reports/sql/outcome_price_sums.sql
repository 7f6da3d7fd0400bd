SELECT market_id, bucket_start AS hour_start, outcomes, round(sum(price), 6) AS price_sum,
    epoch_ms(max(last_ts)) - epoch_ms(min(last_ts)) AS skew_ms
FROM {{resample_prices}}
JOIN (SELECT *, count(*) OVER (PARTITION BY market_id) AS outcomes FROM stored_outcomes)
    USING (outcome_id)
GROUP BY market_id, bucket_start, outcomes
HAVING outcomes > 1 AND count(*) = outcomes AND price_sum NOT BETWEEN 0.99 AND 1.01
