SELECT event_id, coalesce(last_offset, 0) AS resumed_at, coalesce(due, 0) AS fetched,
    coalesce(next_offset, last_offset) AS last_offset,
    coalesce(accepted, total_fetched) AS total_fetched,
    if(due > 0, {{default_run_time}}, last_scraped_at) AS last_scraped_at
FROM stored_events
LEFT JOIN (
    SELECT request_key AS event_id, count(*) AS due, max(at_offset) + 1 AS next_offset,
        count(*) FILTER (reason IS NULL) AS accepted
    FROM {{screened_comments}} GROUP BY 1
) USING (event_id)
