SELECT read_by, comment_id, event_id, user_address, user_name, parent_comment_id, body, created_at
FROM stored_comments LEFT JOIN stored_profiles ON address = user_address,
    (VALUES ('event'), ('author'), ('time')) AS reads(read_by)
WHERE CASE read_by
    WHEN 'event' THEN event_id = (
        SELECT event_id FROM stored_comments GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    WHEN 'author' THEN user_address = (
        SELECT user_address FROM stored_comments GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    ELSE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
        AND created_at < TIMESTAMPTZ '2025-06-08 00:00:00+00'
END
