WITH found AS (
    SELECT event_id, last_offset, total_fetched, last_scraped_at,
        floor((epoch_ms({{default_run_time}}) - epoch_ms(last_scraped_at)) / 3600000)::BIGINT
            AS age_hours
    FROM stored_events WHERE last_offset IS NOT NULL
)
SELECT request_id, found.*
FROM read_requests AS request, found
WHERE target = 'checkpoints'
    AND (request.event_id IS NULL OR request.event_id = found.event_id)
    AND (from_ts IS NULL OR from_ts <= last_scraped_at)
    AND (to_ts IS NULL OR last_scraped_at < to_ts)
