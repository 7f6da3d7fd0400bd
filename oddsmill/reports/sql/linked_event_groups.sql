WITH RECURSIVE links AS (SELECT event_id, market_id, volume_num FROM {{event_markets}}),
reached(event_id, other) AS (
    SELECT event_id, event_id FROM stored_events
    UNION
    SELECT reached.event_id, b.event_id
    FROM reached JOIN links AS a ON a.event_id = other JOIN links AS b USING (market_id)
), members AS (
    SELECT event_id, min(other) AS group_id, count(*) AS group_events FROM reached GROUP BY 1
)
SELECT members.*, count(market_id) AS group_markets, sum(volume_num) AS group_volume
FROM members
LEFT JOIN (SELECT DISTINCT group_id, market_id, volume_num FROM members JOIN links USING (event_id))
    USING (group_id)
GROUP BY ALL
