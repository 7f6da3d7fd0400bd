SELECT event_id, slug, title, category, closed, featured, volume, comment_count,
    start_date, end_date, event_date, created_at, created_in_db
FROM stored_events
UNION ALL
SELECT id, slug, item ->> 'title', item ->> 'category',
    if(json_exists(item, 'closed'), (item ->> 'closed')::BOOLEAN, false),
    if(json_exists(item, 'featured'), (item ->> 'featured')::BOOLEAN, false),
    (item ->> 'volume')::DOUBLE, (item ->> 'commentCount')::INT,
    item ->> 'startDate', item ->> 'endDate', instants['eventDate'], instants['createdAt'],
    {{default_run_time}}
FROM {{screened_market_objects}}
WHERE kind = 'event' AND reason IS NULL AND id NOT IN (SELECT event_id FROM stored_events)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq, place) = 1
