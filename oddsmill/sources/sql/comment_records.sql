-- One row per comment record.
WITH records AS (
    SELECT DISTINCT seq, request_key, page_offset + pos AS at_offset, TRY_CAST(payload AS JSON) AS c
    FROM comment_feed
    WHERE fetch_error IS NULL AND payload IS NOT NULL
), objects AS (
    SELECT seq, c AS item, []::VARCHAR[] AS flags, []::VARCHAR[] AS numbers,
        ['reactionCount', 'reportCount'] AS integers, ['reactions'] AS lists
    FROM records
    UNION ALL
    SELECT seq, (c -> 'profile'), ['displayUsernamePublic', 'isMod', 'isCreator'], [], [], []
    FROM records WHERE json_type(c, 'profile') <> 'NULL'
)
SELECT *, (c ->> 'id') AS id, nullif(c ->> 'parentCommentID', '') AS parent,
    (c ->> '$.profile.baseAddress') AS author, (c ->> '$.profile.proxyWallet') AS wallet,
    [c ->> 'createdAt', c ->> 'updatedAt'] AS date_texts,
    list_transform(date_texts, lambda text: {{iso_instant}}) AS instants,
    len(list_filter(date_texts, lambda text: text <> '' AND {{iso_instant}} IS NULL)) > 0
        AS bad_date
FROM records
JOIN (SELECT seq, bool_and({{has_declared_types}}) AS readable FROM objects GROUP BY seq)
    USING (seq)
