SELECT * EXCLUDE (run_id), {{default_run_time}} AS scraped_at
FROM {{polled_positions}}
SEMI JOIN (
    SELECT request_key AS proxy_wallet, max(run_id) AS run_id
    FROM {{successful_position_polls}} GROUP BY 1
) USING (proxy_wallet, run_id)
