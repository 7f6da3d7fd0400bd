WITH runs AS (
    SELECT run_id,
        first(run_type ORDER BY logged_at, entry_id) FILTER (kind = 'start') AS run_type,
        if(bool_or(kind = 'complete'),
            last(status ORDER BY logged_at, entry_id) FILTER (kind = 'complete'), 'running')
                AS status,
        min(logged_at) FILTER (kind = 'start') AS start_time,
        max(logged_at) FILTER (kind = 'complete') AS end_time,
        epoch_ms(end_time) - epoch_ms(start_time) AS duration_ms,
        coalesce(arg_max(COLUMNS('.*_(scraped|taken|processed|stored)$'), (logged_at, entry_id))
            FILTER (kind = 'counters'), 0) AS '\0',
        string_agg(message, chr(10) ORDER BY
            CASE stage WHEN 'markets' THEN 1 WHEN 'comments' THEN 2 WHEN 'price-history' THEN 3
                ELSE 4 END,
            logged_at, entry_id) FILTER (kind = 'error') AS errors,
        count(message) FILTER (kind = 'error') AS error_count
    FROM (SELECT DISTINCT * EXCLUDE (counters), counters.* FROM run_log)
    GROUP BY run_id
)
SELECT * FROM runs WHERE start_time IS NOT NULL
