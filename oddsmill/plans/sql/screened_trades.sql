-- The trade lines of known wallets, with what the trade load makes of each.
WITH typed AS (
    SELECT seq, run_id, request_key, page_offset, page_limit, is_record, fetch_error,
        (item ->> 'transactionHash') AS transaction_hash, (item ->> 'proxyWallet') AS proxy_wallet,
        (item ->> 'side') AS side, (item ->> 'asset') AS asset,
        TRY_CAST(item ->> 'size' AS DOUBLE) AS shares,
        TRY_CAST(item ->> 'price' AS DOUBLE) AS price,
        to_timestamp(TRY_CAST(item ->> 'timestamp' AS BIGINT)) AS ts,
        nullif(item ->> 'icon', '') AS icon, readable, complete
    FROM {{wallet_lines}} WHERE feed = 'trades' AND known
), checked AS (
    SELECT *,
        complete AND side IN ('BUY', 'SELL') AND EXISTS (
            SELECT 1 FROM stored_profiles AS p WHERE p.proxy_wallet = typed.proxy_wallet)
                AS is_valid,
        coalesce(readable AND ts <= (
            SELECT max(s.ts) FROM stored_trades AS s WHERE s.proxy_wallet = request_key), false
        ) AS is_old
    FROM typed
), pages AS (
    SELECT request_key, run_id, page_offset, NOT coalesce(
        bool_or(bool_or(is_old) OR count(*) FILTER (is_record) < max(page_limit)) OVER (
            PARTITION BY request_key, run_id ORDER BY page_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_read
    FROM checked GROUP BY request_key, run_id, page_offset
)
SELECT *,
    bool_or(is_read AND (fetch_error IS NOT NULL OR is_record AND NOT is_old AND NOT is_valid))
        OVER (PARTITION BY request_key, run_id) AS poll_failed
FROM checked JOIN pages USING (request_key, run_id, page_offset)
