-- The records that each successful position poll keeps.
SELECT run_id, seq, request_key AS proxy_wallet, (item ->> 'asset') AS asset,
    (item ->> 'conditionId') AS condition_id,
    TRY_CAST(item ->> 'size' AS DOUBLE) AS shares,
    TRY_CAST(item ->> 'avgPrice' AS DOUBLE) AS avg_price,
    TRY_CAST(item ->> 'initialValue' AS DOUBLE) AS initial_value,
    TRY_CAST(item ->> 'currentValue' AS DOUBLE) AS current_value,
    TRY_CAST(item ->> 'cashPnl' AS DOUBLE) AS cash_pnl,
    TRY_CAST(item ->> 'realizedPnl' AS DOUBLE) AS realized_pnl,
    nullif(item ->> 'icon', '') AS icon, (item ->> 'endDate') AS end_date
FROM {{wallet_lines}} JOIN {{successful_position_polls}} USING (request_key, run_id)
WHERE feed = 'positions' AND (item ->> 'proxyWallet') = request_key AND shares >= 0
    AND (item ->> 'redeemable') = 'false' AND (item ->> 'mergeable') = 'false'
QUALIFY row_number() OVER (
    PARTITION BY request_key, run_id ORDER BY current_value DESC, asset, seq) <= 500
