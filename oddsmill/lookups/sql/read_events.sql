WITH found AS (
    SELECT event_id, market_id, slug, title, active, featured, closed, question
    FROM stored_events LEFT JOIN (
        SELECT DISTINCT unnest(event_ids) AS event_id, market_id, question FROM stored_markets
    ) USING (event_id)
)
SELECT request_id, found.*
FROM read_requests AS request, found
WHERE target = 'events'
    AND (request.event_id IS NULL OR request.event_id = found.event_id)
    AND (request.active IS NULL OR request.active = found.active)
    AND (request.featured IS NULL OR request.featured = found.featured)
    AND (request.closed IS NULL OR request.closed = found.closed)
