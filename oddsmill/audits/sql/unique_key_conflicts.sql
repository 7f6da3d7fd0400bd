WITH objects AS (SELECT * FROM {{market_objects}} WHERE readable),
claims(key_name, key_value, claimant, is_stored) AS (
    SELECT 'market_slug', slug, market_id, true FROM stored_markets
    UNION ALL SELECT 'event_slug', slug, event_id, true FROM stored_events
    UNION ALL SELECT 'profile_wallet', proxy_wallet, address, true FROM stored_profiles
    UNION ALL SELECT 'token', token_id, market_id, true FROM stored_outcomes
    UNION ALL SELECT kind || '_slug', slug, id, false FROM objects
    UNION ALL SELECT 'profile_wallet', wallet, author, false FROM {{comment_records}} WHERE readable
    UNION ALL
    SELECT 'token',
        unnest(json_transform(TRY_CAST(item ->> 'clobTokenIds' AS JSON), '["VARCHAR"]')),
        id, false
    FROM objects WHERE kind = 'market'
)
SELECT key_name, key_value, count(DISTINCT claimant) AS owners,
    count(DISTINCT claimant) FILTER (is_stored) AS stored_owners,
    min(claimant) AS lowest_owner, max(claimant) AS highest_owner
FROM claims
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING owners > 1
