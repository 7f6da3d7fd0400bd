WITH notes AS (
    SELECT *, max(logged_at) FILTER (kind IN ('start', 'counters'))
        OVER (PARTITION BY run_id ORDER BY logged_at, entry_id) AS began
    FROM (SELECT DISTINCT * FROM run_log)
    QUALIFY kind = 'progress' AND began IS NOT NULL
)
SELECT entry_id, run_id, stage, (epoch_ms(logged_at) - epoch_ms(began)) / 1000 AS elapsed_seconds,
    items_done / nullif(elapsed_seconds, 0) AS rate,
    100 * items_done / nullif(items_total, 0) AS percent_done,
    CASE
        WHEN rate IS NULL OR items_total IS NULL THEN NULL
        WHEN rate > 0 AND items_total > items_done THEN (items_total - items_done) / rate
        ELSE 0
    END AS eta_seconds
FROM notes
