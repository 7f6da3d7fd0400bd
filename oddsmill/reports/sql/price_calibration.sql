SELECT least(greatest(floor(10 * forecast), 0), 9)::INT AS price_bin, count(*) AS cases,
    count(*) FILTER (won) AS wins, avg(forecast) AS mean_forecast,
    avg(pow(forecast - won::INT, 2)) AS brier
FROM {{forecast_cases}}
GROUP BY 1
