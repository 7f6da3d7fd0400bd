SELECT run_type, status, count(*) AS runs, count(*) FILTER (error_count > 0) AS runs_with_errors,
    sum(error_count)::BIGINT AS error_total, avg(duration_ms) AS mean_duration_ms,
    max(duration_ms) AS max_duration_ms, max(start_time) AS last_start
FROM {{run_ledger}}
GROUP BY ALL
