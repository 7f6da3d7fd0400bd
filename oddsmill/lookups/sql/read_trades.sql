WITH found AS (
    SELECT transaction_hash, proxy_wallet, condition_id, asset, side, shares, price, ts, outcome,
        title
    FROM stored_trades
)
SELECT request_id, found.*
FROM read_requests AS request, found
WHERE target = 'trades'
    AND (request.transaction_hash IS NULL OR request.transaction_hash = found.transaction_hash)
    AND (request.proxy_wallet IS NULL OR request.proxy_wallet = found.proxy_wallet)
    AND (request.condition_id IS NULL OR request.condition_id = found.condition_id)
    AND (from_ts IS NULL OR from_ts <= ts) AND (to_ts IS NULL OR ts < to_ts)
