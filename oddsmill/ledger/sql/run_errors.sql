SELECT run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY
        list_position(['markets', 'comments', 'price-history'], stage) NULLS LAST,
        logged_at, entry_id) AS error_number,
    stage, logged_at, message
FROM (SELECT DISTINCT * FROM run_log)
WHERE kind = 'error' AND message IS NOT NULL
    AND run_id IN (SELECT run_id FROM run_log WHERE kind = 'start')
