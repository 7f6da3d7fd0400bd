SELECT seq, request_key AS event_id, CASE WHEN readable THEN id END AS comment_id, reason
FROM {{screened_comments}}
WHERE reason IS NOT NULL
