WITH RECURSIVE tagged AS (
    SELECT market_id, unnest(list_distinct(tag_ids)) AS tag_id FROM stored_markets
), subsets(market_id, tags) AS (
    SELECT market_id, [tag_id] FROM tagged
    UNION ALL
    SELECT market_id, list_append(tags, tag_id) FROM subsets JOIN tagged USING (market_id)
    WHERE tag_id > tags[-1]
)
SELECT array_to_string(tags, ',') AS tag_set, len(tags)::INT AS set_size, count(*) AS markets,
    count(*) / (SELECT count(*) FROM stored_markets) AS support
FROM subsets
WHERE len(tags) > 1
GROUP BY tags
HAVING count(*) >= 2 AND 500 * count(*) >= (SELECT count(*) FROM stored_markets)
