SELECT transaction_hash, asset, side, proxy_wallet, shares, price, ts, false AS is_new
FROM stored_trades
UNION ALL
SELECT transaction_hash, asset, side, proxy_wallet, shares, price, ts, true
FROM {{screened_trades}} ANTI JOIN stored_trades USING (transaction_hash, asset, side)
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY transaction_hash, asset, side ORDER BY seq) = 1
