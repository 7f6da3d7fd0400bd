-- A value in a list is one that is set, also if it is null.
WITH sightings AS (
    SELECT market_id, NULL::BIGINT AS from_seq, scraped_at AS seen_at, [slug] AS slug,
        [question] AS question, [category] AS category, [active] AS active, [closed] AS closed,
        [outcomes] AS outcomes, end_date, closed_time
    FROM stored_markets
    UNION ALL
    SELECT market_id, seq, landed_at,
        if(json_exists(item, 'slug'), [item ->> 'slug'], NULL),
        if(json_exists(item, 'question'), [item ->> 'question'], NULL),
        if(json_exists(item, 'category'), [item ->> 'category'], NULL),
        if(json_exists(item, 'active'), [(item ->> 'active')::BOOLEAN], NULL),
        if(json_exists(item, 'closed'), [(item ->> 'closed')::BOOLEAN], NULL),
        if(json_exists(item, 'outcomes'), [item ->> 'outcomes'], NULL),
        instants['endDate'], instants['closedTime']
    FROM {{screened_market_objects}} WHERE kind = 'market' AND reason IS NULL
), states AS (
    SELECT market_id, from_seq, seen_at, {
        'slug': (last_value(slug IGNORE NULLS) OVER in_order)[1],
        'question': (last_value(question IGNORE NULLS) OVER in_order)[1],
        'category': (last_value(category IGNORE NULLS) OVER in_order)[1],
        'active': coalesce(last_value(active IGNORE NULLS) OVER in_order, [false])[1],
        'closed': coalesce(last_value(closed IGNORE NULLS) OVER in_order, [false])[1],
        'outcomes': (last_value(outcomes IGNORE NULLS) OVER in_order)[1],
        'end_date': end_date, 'closed_time': closed_time
    } AS state
    FROM sightings WINDOW in_order AS (PARTITION BY market_id ORDER BY from_seq NULLS FIRST)
), changes AS (
    FROM states QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY market_id ORDER BY from_seq NULLS FIRST)
), versions AS (
    SELECT market_id, (row_number() OVER in_order)::INT AS version, from_seq,
        max(seen_at) OVER in_order AS valid_from, state
    FROM changes WINDOW in_order AS (PARTITION BY market_id ORDER BY from_seq NULLS FIRST)
)
SELECT market_id, version, from_seq, valid_from,
    lead(valid_from) OVER (PARTITION BY market_id ORDER BY version) AS valid_to, unnest(state)
FROM versions
