SELECT address, written.*, reacted.*, traded.*
FROM stored_profiles AS p,
LATERAL (
    SELECT count(*) AS comments, count(DISTINCT event_id) AS events_commented,
        coalesce(sum(report_count), 0)::BIGINT AS reports
    FROM stored_comments WHERE user_address = address
) AS written,
LATERAL (
    SELECT count(DISTINCT r.reaction_id) AS reactions_given
    FROM (SELECT unnest(reactions) AS r FROM stored_comments) WHERE r.user_address = address
) AS reacted,
LATERAL (
    SELECT count(*) AS trades, count(DISTINCT condition_id) AS markets_traded,
        coalesce(sum(shares * price), 0) AS traded_value,
        min(ts) AS first_trade_at, max(ts) AS last_trade_at
    FROM stored_trades AS t WHERE t.proxy_wallet = p.proxy_wallet
) AS traded
