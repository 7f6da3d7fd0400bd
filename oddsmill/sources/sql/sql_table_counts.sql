SELECT 'stored_markets' AS table_name, count(*) AS row_count FROM stored_markets
UNION ALL SELECT 'stored_events', count(*) FROM stored_events
UNION ALL SELECT 'stored_outcomes', count(*) FROM stored_outcomes
UNION ALL SELECT 'stored_prices', count(*) FROM stored_prices
UNION ALL SELECT 'stored_profiles', count(*) FROM stored_profiles
UNION ALL SELECT 'stored_comments', count(*) FROM stored_comments
UNION ALL SELECT 'stored_trades', count(*) FROM stored_trades
