WITH fed AS (
    SELECT (r ->> 'id') AS reaction_id, id AS comment_id,
        (r ->> 'reactionType') AS reaction_type, (r ->> 'userAddress') AS user_address
    FROM {{screened_comments}}, unnest(json_extract(c, '$.reactions[*]')) WITH ORDINALITY AS t(r, n)
    WHERE reason IS NULL AND reaction_id <> '' AND reaction_type <> '' AND user_address <> ''
    QUALIFY row_number() OVER (PARTITION BY reaction_id ORDER BY seq DESC, n DESC) = 1
), kept AS (
    SELECT r.reaction_id, comment_id, r.reaction_type, r.user_address
    FROM stored_comments, unnest(reactions) WITH ORDINALITY AS t(r, n)
    WHERE r.reaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.reaction_id ORDER BY comment_id, n) = 1
)
SELECT *, reaction_id NOT IN (SELECT reaction_id FROM kept) AS is_new FROM fed
UNION ALL
SELECT *, false FROM kept ANTI JOIN fed USING (reaction_id)
