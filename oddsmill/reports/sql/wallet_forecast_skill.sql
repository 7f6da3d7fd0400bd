WITH tokens AS (
    SELECT * FROM {{resolved_tokens}}
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY market_id, place) = 1
), placed AS (
    SELECT proxy_wallet, asset, won, sum(shares * price) / sum(shares) AS chance
    FROM stored_trades JOIN tokens ON token_id = asset
    WHERE side = 'BUY' AND shares > 0 AND price > 0 AND price < 1 AND ts < closed_time
    GROUP BY ALL
)
SELECT proxy_wallet, count(*) AS bets, count(*) FILTER (won) AS wins, sum(chance) AS expected_wins,
    round((wins - expected_wins) / sqrt(sum(chance * (1 - chance))), 6) AS skill
FROM placed GROUP BY proxy_wallet
