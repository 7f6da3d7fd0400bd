SELECT outcome_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket_start,
    max(ts) AS last_ts, arg_max(price, ts) AS price, count(*) AS points
FROM stored_prices
GROUP BY ALL
