SELECT category, count(*) AS total, count(*) FILTER (prices_scraped_at IS NULL) AS pending,
    count(prices_scraped_at) AS done, 100 * done / total AS percent_done,
    min(prices_scraped_at) AS oldest_scrape
FROM stored_outcomes LEFT JOIN stored_markets USING (market_id)
GROUP BY category
