SELECT market_id, slug, category, scraped_at,
    (epoch_ms({{default_run_time}}) - epoch_ms(scraped_at)) // 3600000 AS age_hours,
    coalesce(end_date < {{default_run_time}}, false) AS overdue,
    row_number() OVER (PARTITION BY category ORDER BY scraped_at, market_id) AS category_rank
FROM stored_markets
WHERE active AND NOT closed AND scraped_at < {{default_run_time}} - INTERVAL 168 HOURS
