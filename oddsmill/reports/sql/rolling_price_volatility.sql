WITH closes AS (
    SELECT outcome_id, (ts AT TIME ZONE 'UTC')::DATE AS close_day, arg_max(price, ts) AS close_price
    FROM stored_prices GROUP BY ALL
), calendar AS (
    SELECT outcome_id,
        unnest(generate_series(min(close_day), max(close_day), INTERVAL 1 DAY))::DATE AS price_day
    FROM closes GROUP BY 1
), daily AS (
    SELECT c.outcome_id, price_day, close_price, close_day < price_day AS is_filled,
        close_price - lag(close_price) OVER (PARTITION BY c.outcome_id ORDER BY price_day)
            AS price_change
    FROM calendar AS c ASOF JOIN closes ON closes.outcome_id = c.outcome_id
        AND close_day <= price_day
)
SELECT *, round(stddev_samp(price_change) OVER (
    PARTITION BY outcome_id ORDER BY price_day ROWS 6 PRECEDING), 10) AS volatility
FROM daily
