SELECT run_id, row_number() OVER (ORDER BY start_time DESC, run_id DESC)::INT AS recency,
    * EXCLUDE (run_id, end_time, errors) REPLACE (coalesce(duration_ms, 0) AS duration_ms)
FROM {{run_ledger}}
QUALIFY recency <= 10
