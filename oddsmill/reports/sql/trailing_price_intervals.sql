WITH intervals(interval_name, minutes) AS (
    VALUES ('1m', 1), ('1h', 60), ('6h', 360), ('1d', 1440), ('1w', 10080), ('max', NULL)
)
SELECT outcome_id, interval_name, count(*) AS points, arg_min(price, ts) AS first_price,
    arg_max(price, ts) AS last_price, min(price) AS low, max(price) AS high,
    last_price - first_price AS price_change
FROM (SELECT *, max(ts) OVER (PARTITION BY outcome_id) AS end_ts FROM stored_prices)
JOIN intervals ON minutes IS NULL OR ts > end_ts - to_minutes(minutes)
GROUP BY outcome_id, interval_name
