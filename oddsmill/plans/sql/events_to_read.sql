-- The events and checkpoints that the comment stage of a full load starts from.
SELECT event_id, last_offset FROM {{load_events}} LEFT JOIN stored_events USING (event_id)
