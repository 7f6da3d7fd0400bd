SELECT transaction_hash, proxy_wallet, condition_id, side, shares, price, ts, address, user_name
FROM stored_trades LEFT JOIN stored_profiles USING (proxy_wallet)
WHERE ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-06-08 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY address) = 1
