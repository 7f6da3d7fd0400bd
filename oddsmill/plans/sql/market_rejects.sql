SELECT seq, CASE WHEN readable THEN id END AS market_id, reason
FROM {{screened_market_objects}}
WHERE kind = 'market' AND reason IS NOT NULL
