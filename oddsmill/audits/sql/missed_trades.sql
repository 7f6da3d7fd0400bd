SELECT transaction_hash, seq, proxy_wallet, ts, shares * price AS trade_value,
    CASE WHEN is_old THEN 'not_newer' WHEN NOT is_read THEN 'behind_stop' ELSE 'failed_poll' END
        AS reason
FROM {{screened_trades}} ANTI JOIN {{load_trades}} USING (transaction_hash)
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY seq) = 1
