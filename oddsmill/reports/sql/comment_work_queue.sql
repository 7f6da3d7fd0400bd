SELECT event_id, TRY_CAST(regexp_extract(event_id, '^\s*([+-]?\d+)', 1) AS BIGINT) AS event_number,
    coalesce(last_offset, 0) AS resume_at,
    if(comment_count < resume_at, 0, comment_count - resume_at) AS expected, last_scraped_at
FROM stored_events
WHERE regexp_matches(event_id, '^\s*[+-]?\d')
