SELECT comment_id, event_id, proxy_wallet,
    count(*) FILTER (ts < created_at) AS trades_before,
    count(*) FILTER (ts >= created_at) AS trades_after,
    sum(if(ts < created_at, shares * price, 0)) AS value_before,
    sum(if(ts >= created_at, shares * price, 0)) AS value_after
FROM stored_comments
JOIN stored_profiles ON address = user_address
JOIN {{event_trades}} USING (proxy_wallet, event_id)
WHERE abs(epoch_ms(ts) - epoch_ms(created_at)) <= 86400000
GROUP BY ALL
