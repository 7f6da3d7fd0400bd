-- Every outcome after a price load. `loaded` is null for those that were not polled.
SELECT outcome_id, token_id, loaded, has_points, last_ts, last_price,
    o.prices_scraped_at IS NULL AS was_pending,
    if(loaded, {{default_run_time}}, o.prices_scraped_at) AS prices_scraped_at,
    if(loaded, last_size, o.prices_count)::INT AS prices_count,
    coalesce(new_points, 0) AS inserted
FROM stored_outcomes AS o
LEFT JOIN (
    SELECT outcome_id, bool_or(succeeded) AS loaded, bool_or(len(points) > 0) AS has_points,
        arg_max(len(points), seq) FILTER (succeeded) AS last_size
    FROM {{price_responses}} GROUP BY 1
) USING (outcome_id)
LEFT JOIN (
    SELECT outcome_id, count(*) AS new_points, max(ts) AS last_ts, arg_max(price, ts) AS last_price
    FROM {{new_prices}} GROUP BY 1
) USING (outcome_id)
