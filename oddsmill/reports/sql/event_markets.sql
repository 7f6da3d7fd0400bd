-- Each stored event with each of its markets, once.
SELECT * FROM (SELECT *, unnest(list_distinct(event_ids)) AS event_id FROM stored_markets)
SEMI JOIN stored_events USING (event_id)
