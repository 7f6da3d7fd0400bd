-- The due comment records, each with the reason to reject it, if any.
WITH RECURSIVE due AS (
    SELECT r.*, CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN id IS NULL OR (c ->> 'body') IS NULL OR author IS NULL
            OR (c ->> 'parentEntityType') IS DISTINCT FROM 'Event' THEN 'bad_field'
        WHEN bad_date THEN 'bad_date'
    END AS flaw
    FROM {{comment_records}} AS r JOIN stored_events ON event_id = request_key
    WHERE regexp_matches(event_id, '^\s*[+-]?\d') AND at_offset >= coalesce(last_offset, 0)
), taken AS (
    SELECT seq, 'wallet_taken' AS conflict FROM due
    WHERE flaw IS NULL AND wallet IS NOT NULL
        AND author NOT IN (SELECT address FROM stored_profiles)
    QUALIFY author <> first(author) OVER (PARTITION BY wallet ORDER BY seq)
        OR wallet IN (SELECT proxy_wallet FROM stored_profiles)
), sound AS (
    SELECT id, parent FROM due ANTI JOIN taken USING (seq) WHERE flaw IS NULL
), grounded(id) AS (
    SELECT * FROM (
        SELECT comment_id FROM stored_comments UNION SELECT id FROM sound WHERE parent IS NULL)
    UNION
    SELECT sound.id FROM sound JOIN grounded ON sound.parent = grounded.id
)
SELECT due.*, coalesce(flaw, conflict, CASE
    WHEN parent IS NOT NULL AND parent NOT IN (SELECT id FROM grounded) THEN 'orphan'
END) AS reason
FROM due LEFT JOIN taken USING (seq)
