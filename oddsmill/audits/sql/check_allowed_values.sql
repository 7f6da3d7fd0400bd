WITH entries AS (SELECT DISTINCT * FROM run_log),
offending(field, found, occurred_at) AS (
    SELECT 'run_type', run_type, logged_at FROM entries
    WHERE kind = 'start' AND coalesce(run_type, '') NOT IN (
        'markets', 'comments', 'prices', 'price-history', 'user-positions', 'user-trades', 'all')
    UNION ALL
    SELECT 'status', status, logged_at FROM entries
    WHERE kind = 'complete' AND coalesce(status, '') NOT IN ('completed', 'failed')
    UNION ALL
    SELECT 'side', side, ts FROM stored_trades WHERE side NOT IN ('BUY', 'SELL')
)
SELECT field, found, count(*) AS violations, min(occurred_at) AS first_at,
    max(occurred_at) AS last_at
FROM offending
GROUP BY ALL
