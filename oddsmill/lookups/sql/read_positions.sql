WITH found AS (
    SELECT true AS is_new, seq AS row_id, proxy_wallet, condition_id, asset, shares, avg_price,
        current_value, cash_pnl, scraped_at
    FROM {{load_positions}}
    UNION ALL
    SELECT false, position_id, proxy_wallet, condition_id, asset, shares, avg_price,
        current_value, cash_pnl, scraped_at
    FROM prior_positions
    WHERE proxy_wallet NOT IN (SELECT request_key FROM {{successful_position_polls}})
)
SELECT request_id, found.*
FROM read_requests AS request, found
WHERE target = 'positions'
    AND (request.proxy_wallet IS NULL OR request.proxy_wallet = found.proxy_wallet)
    AND (request.condition_id IS NULL OR request.condition_id = found.condition_id)
    AND (from_ts IS NULL OR from_ts <= scraped_at) AND (to_ts IS NULL OR scraped_at < to_ts)
