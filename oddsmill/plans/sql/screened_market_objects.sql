-- The objects of all market records, each with the reason to reject its record, if any.
WITH stored_tags AS (SELECT '' AS tag_id, '' AS slug WHERE false)
FROM {{market_objects_screened_with_tags}}
