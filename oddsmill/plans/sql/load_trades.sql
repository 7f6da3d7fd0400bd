SELECT transaction_hash, proxy_wallet, side, asset, shares, price, ts, icon, false AS is_new
FROM stored_trades
UNION ALL
SELECT transaction_hash, proxy_wallet, side, asset, shares, price, ts, icon, true
FROM {{new_trades}}
