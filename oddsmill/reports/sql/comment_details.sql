SELECT c.comment_id, e.title AS event_title, user_name, is_mod,
    parent.user_address AS parent_author,
    (SELECT count(*) FROM stored_comments AS r WHERE r.parent_comment_id = c.comment_id) AS replies,
    list_unique([r.reaction_id FOR r IN c.reactions])::BIGINT AS reactions,
    list_unique([r.reaction_id FOR r IN c.reactions IF r.reaction_type = 'HEART'])::BIGINT AS hearts
FROM stored_comments AS c
LEFT JOIN stored_events AS e USING (event_id)
LEFT JOIN stored_profiles ON address = c.user_address
LEFT JOIN stored_comments AS parent ON parent.comment_id = c.parent_comment_id
