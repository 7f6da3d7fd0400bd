WITH fed AS (
    SELECT id AS comment_id,
        arg_max(request_key, seq) AS event_id,
        arg_max(parent, seq) AS parent_comment_id,
        arg_max(author, seq) AS user_address,
        arg_max([c ->> 'replyAddress'], seq) FILTER (json_exists(c, 'replyAddress'))
            AS reply_address,
        arg_max(c ->> 'body', seq) AS body,
        arg_max(c ->> 'reactionCount', seq)::INT AS reaction_count,
        arg_max(c ->> 'reportCount', seq)::INT AS report_count,
        arg_max(coalesce(instants[1], {{default_run_time}}), seq) AS created_at,
        arg_max(coalesce(instants[2], {{default_run_time}}), seq) AS updated_at
    FROM {{screened_comments}} WHERE reason IS NULL GROUP BY id
)
SELECT comment_id,
    coalesce(fed.event_id, s.event_id) AS event_id,
    coalesce(fed.parent_comment_id, s.parent_comment_id) AS parent_comment_id,
    coalesce(fed.user_address, s.user_address) AS user_address,
    coalesce(fed.reply_address, [s.reply_address])[1] AS reply_address,
    coalesce(fed.body, s.body) AS body,
    coalesce(fed.reaction_count, s.reaction_count, 0) AS reaction_count,
    coalesce(fed.report_count, s.report_count, 0) AS report_count,
    coalesce(fed.created_at, s.created_at) AS created_at,
    coalesce(fed.updated_at, s.updated_at) AS updated_at,
    coalesce(s.scraped_at, {{default_run_time}}) AS scraped_at
FROM stored_comments AS s FULL JOIN fed USING (comment_id)
