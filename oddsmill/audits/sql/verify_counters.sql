WITH counters(counter, entity_id, stated, actual) AS (
    SELECT 'prices_count', token_id, prices_count::BIGINT,
        (SELECT count(*) FROM stored_prices AS p WHERE p.outcome_id = o.outcome_id)
    FROM stored_outcomes AS o
    UNION ALL
    SELECT 'reaction_count', comment_id, reaction_count,
        list_unique(list_transform(reactions, lambda r: r.reaction_id))::BIGINT
    FROM stored_comments
    UNION ALL
    SELECT 'comment_count', event_id, comment_count,
        (SELECT count(*) FROM stored_comments AS c WHERE c.event_id = e.event_id)
    FROM stored_events AS e
)
SELECT *, stated - actual AS difference FROM counters WHERE stated <> actual
