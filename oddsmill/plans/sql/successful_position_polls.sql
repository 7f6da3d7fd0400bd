SELECT request_key, run_id
FROM {{wallet_lines}}
WHERE feed = 'positions' AND known
GROUP BY ALL
HAVING bool_and(fetch_error IS NULL AND (complete OR NOT is_record))
