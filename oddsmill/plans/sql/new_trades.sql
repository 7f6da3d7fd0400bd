-- The records that the trade load inserts.
SELECT * FROM {{screened_trades}} ANTI JOIN stored_trades USING (transaction_hash)
WHERE is_record AND is_read AND NOT is_old AND NOT poll_failed
QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY seq) = 1
