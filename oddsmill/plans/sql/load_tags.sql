SELECT id AS tag_id, (item ->> 'label') AS label, slug,
    if(json_exists(item, 'forceShow'), (item ->> 'forceShow')::BOOLEAN, false) AS force_show,
    if(json_exists(item, 'forceHide'), (item ->> 'forceHide')::BOOLEAN, false) AS force_hide,
    if(json_exists(item, 'isCarousel'), (item ->> 'isCarousel')::BOOLEAN, false) AS is_carousel,
    instants['publishedAt'] AS published_at,
    instants['createdAt'] AS created_at,
    instants['updatedAt'] AS updated_at
FROM {{screened_market_objects}}
WHERE kind = 'tag' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq, place) = 1
