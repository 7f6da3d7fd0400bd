-- Each trade with each event that one of its markets lists, once.
SELECT * FROM stored_trades
JOIN (SELECT DISTINCT condition_id, unnest(event_ids) AS event_id FROM stored_markets)
    USING (condition_id)
