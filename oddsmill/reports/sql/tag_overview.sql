SELECT linked_id AS tag_id, label, count(*) AS markets,
    count(*) FILTER (NOT closed) AS open_markets,
    sum(volume_num) AS market_volume, sum(liquidity_num) AS market_liquidity
FROM {{load_market_links}}
JOIN {{merged_markets}} USING (market_id)
LEFT JOIN {{load_tags}} AS tags ON tags.tag_id = linked_id
WHERE kind = 'tag'
GROUP BY linked_id, label
