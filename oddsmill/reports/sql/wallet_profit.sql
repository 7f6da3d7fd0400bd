WITH marked AS (
    SELECT *, coalesce(quoted, first(price) OVER (
        PARTITION BY asset ORDER BY ts DESC, transaction_hash DESC)) AS mark
    FROM stored_trades
    LEFT JOIN (
        SELECT token_id AS asset, arg_max(price, ts) AS quoted
        FROM stored_prices JOIN stored_outcomes USING (outcome_id) GROUP BY 1
    ) USING (asset)
    WHERE side IN ('BUY', 'SELL')
)
SELECT proxy_wallet, count(DISTINCT asset) AS assets,
    round(sum(if(side = 'BUY', shares * price, 0)), 6) AS spent,
    round(sum(if(side = 'SELL', shares * price, 0)), 6) AS received,
    round(sum(if(side = 'BUY', shares, -shares) * mark), 6) AS holding_value,
    round(sum(if(side = 'BUY', shares, -shares) * (mark - price)), 6) AS profit
FROM marked
GROUP BY 1
