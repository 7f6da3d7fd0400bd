WITH found AS (
    SELECT comment_id, event_id, parent_entity_type, user_address, parent_comment_id, body,
        reaction_count, created_at
    FROM stored_comments
)
SELECT request_id, found.*
FROM read_requests AS request, found
WHERE target = 'comments'
    AND (request.event_id IS NULL OR request.event_id = found.event_id)
    AND (request.parent_entity_type IS NULL OR request.parent_entity_type = found.parent_entity_type)
    AND (request.user_address IS NULL OR request.user_address = found.user_address)
    AND (request.parent_comment_id IS NULL OR request.parent_comment_id = found.parent_comment_id)
    AND (from_ts IS NULL OR from_ts <= created_at) AND (to_ts IS NULL OR created_at < to_ts)
