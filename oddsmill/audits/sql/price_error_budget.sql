WITH responses AS {{price_responses}},
stops AS (
    SELECT run_id, list(failed_at ORDER BY failed_at)[101] AS stop_seq
    FROM (
        SELECT run_id, min(seq) AS failed_at FROM responses WHERE NOT succeeded
        GROUP BY run_id, outcome_id)
    GROUP BY run_id
)
SELECT run_id, count(DISTINCT outcome_id) AS tokens_polled,
    count(DISTINCT outcome_id) FILTER (NOT succeeded) AS tokens_failed,
    tokens_failed > 100 AS budget_exceeded, stop_seq,
    count(*) FILTER (seq > stop_seq) AS lines_after_stop
FROM responses LEFT JOIN stops USING (run_id)
GROUP BY run_id, stop_seq
