WITH relations(relation, uses, targets) AS (VALUES
    ('outcome_market', (SELECT list(market_id) FROM stored_outcomes),
        (SELECT list(market_id) FROM stored_markets)),
    ('price_outcome', (SELECT list(outcome_id::VARCHAR) FROM stored_prices),
        (SELECT list(outcome_id::VARCHAR) FROM stored_outcomes)),
    ('market_event', (SELECT flatten(list(event_ids)) FROM stored_markets),
        (SELECT list(event_id) FROM stored_events)),
    ('comment_event', (SELECT list(event_id) FROM stored_comments),
        (SELECT list(event_id) FROM stored_events)),
    ('comment_author', (SELECT list(user_address) FROM stored_comments),
        (SELECT list(address) FROM stored_profiles)),
    ('comment_parent', (SELECT list(parent_comment_id) FROM stored_comments),
        (SELECT list(comment_id) FROM stored_comments)),
    ('reaction_user', (SELECT list(r.user_address) FROM stored_comments, unnest(reactions) AS t(r)),
        (SELECT list(address) FROM stored_profiles)),
    ('trade_wallet', (SELECT list(proxy_wallet) FROM stored_trades),
        (SELECT list(proxy_wallet) FROM stored_profiles)),
    ('trade_asset', (SELECT list(asset) FROM stored_trades),
        (SELECT list(token_id) FROM stored_outcomes)),
    ('trade_market', (SELECT list(condition_id) FROM stored_trades),
        (SELECT list(condition_id) FROM stored_markets))
)
SELECT relation, count(id) AS checked, count(id) FILTER (found IS NULL) AS dangling,
    count(DISTINCT id) FILTER (found IS NULL) AS dangling_values
FROM (SELECT relation FROM relations)
LEFT JOIN (SELECT relation, unnest(uses) AS id FROM relations) USING (relation)
LEFT JOIN (SELECT DISTINCT relation, unnest(targets) AS id, true AS found FROM relations)
    USING (relation, id)
GROUP BY relation
