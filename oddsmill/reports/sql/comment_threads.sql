WITH RECURSIVE tree(comment_id, root_id, depth) AS (
    SELECT comment_id, comment_id, 0 FROM stored_comments AS c
    WHERE NOT EXISTS (SELECT 1 FROM stored_comments AS p WHERE p.comment_id = c.parent_comment_id)
    UNION ALL
    SELECT c.comment_id, root_id, depth + 1
    FROM stored_comments AS c JOIN tree ON c.parent_comment_id = tree.comment_id
)
SELECT comment_id, root_id, depth, thread_size
FROM stored_comments
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM tree)
    USING (comment_id)
