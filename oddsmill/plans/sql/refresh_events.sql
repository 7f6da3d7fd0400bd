WITH last_values AS (
    SELECT id AS event_id, k, last(item ->> k ORDER BY seq, place) AS v
    FROM {{screened_market_objects}}, unnest(json_keys(item)) AS t(k)
    WHERE kind = 'event' AND reason IS NULL
    GROUP BY id, k
), merged AS (
    SELECT event_id, created_in_db IS NULL AS is_new,
        struct_pack(title, category, closed, featured, volume, liquidity, comment_count) AS earlier,
        struct_pack(
            title := coalesce(sent['title'], [title])[1],
            category := coalesce(sent['category'], [category])[1],
            closed := coalesce(sent['closed']::BOOLEAN[], [if(is_new, false, closed)])[1],
            featured := coalesce(sent['featured']::BOOLEAN[], [if(is_new, false, featured)])[1],
            volume := coalesce(sent['volume']::DOUBLE[], [volume])[1],
            liquidity := coalesce(sent['liquidity']::DOUBLE[], [liquidity])[1],
            comment_count := coalesce(sent['commentCount']::INT[], [comment_count])[1]
        ) AS later
    FROM stored_events
    FULL JOIN (SELECT event_id, map(list(k), list([v])) AS sent FROM last_values GROUP BY 1)
        USING (event_id)
)
SELECT event_id, later.*,
    CASE WHEN is_new THEN 'new' WHEN later IS DISTINCT FROM earlier THEN 'changed' ELSE 'same' END
        AS state
FROM merged
