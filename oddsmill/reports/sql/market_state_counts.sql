SELECT category, active, closed, count(*) AS markets, sum(volume_num) AS market_volume,
    max(scraped_at) AS last_scraped_at
FROM stored_markets
GROUP BY ALL
