SELECT transaction_hash, q.ts AS quote_ts, q.price AS quote_price,
    CASE side WHEN 'BUY' THEN t.price - q.price WHEN 'SELL' THEN q.price - t.price END AS slippage
FROM stored_trades AS t
ASOF LEFT JOIN (SELECT * FROM stored_prices JOIN stored_outcomes USING (outcome_id)) AS q
    ON token_id = asset AND q.ts <= t.ts
