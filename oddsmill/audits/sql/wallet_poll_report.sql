WITH processed AS (
    SELECT 'positions' AS feed, request_key, run_id, true AS ok FROM {{successful_position_polls}}
    UNION
    SELECT 'trades', request_key, run_id, true FROM {{screened_trades}} WHERE NOT poll_failed
), kept AS (
    SELECT seq AS kept_seq FROM {{load_positions}} UNION ALL SELECT seq FROM {{new_trades}}
)
SELECT feed, run_id, request_key AS wallet,
    CASE WHEN NOT known THEN 'unknown_wallet' WHEN ok THEN 'processed' ELSE 'failed' END AS result,
    count(*) FILTER (is_record) AS records, count(kept_seq) AS rows_stored
FROM {{wallet_lines}}
LEFT JOIN processed USING (feed, request_key, run_id)
LEFT JOIN kept ON kept_seq = seq
GROUP BY ALL
