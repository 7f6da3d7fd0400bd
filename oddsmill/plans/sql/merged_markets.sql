-- The market table after a load. `sent` maps each key to the last value sent, null included.
WITH accepted AS (
    SELECT * FROM {{screened_market_objects}} WHERE kind = 'market' AND reason IS NULL
), last_values AS (
    SELECT market_id, k, arg_max_null(item ->> k, seq) AS v
    FROM accepted, unnest(json_keys(item)) AS t(k) GROUP BY market_id, k
), fed AS (
    SELECT * FROM (SELECT market_id, map(list(k), list([v])) AS sent FROM last_values GROUP BY 1)
    JOIN (SELECT market_id, arg_max(item, seq) AS item, arg_max(instants, seq) AS instants
        FROM accepted GROUP BY 1) USING (market_id)
), merged AS (
    SELECT *, sent IS NOT NULL AS is_fed, created_in_db IS NULL AS is_new
    FROM stored_markets FULL JOIN fed USING (market_id)
)
SELECT market_id,
    coalesce(sent['slug'], [slug])[1] AS slug,
    coalesce(sent['question'], [question])[1] AS question,
    coalesce(sent['category'], [category])[1] AS category,
    coalesce(sent['active']::BOOLEAN[], [if(is_new, false, active)])[1] AS active,
    coalesce(sent['closed']::BOOLEAN[], [if(is_new, false, closed)])[1] AS closed,
    coalesce(sent['volumeNum']::DOUBLE[], [volume_num])[1] AS volume_num,
    coalesce(sent['liquidityNum']::DOUBLE[], [liquidity_num])[1] AS liquidity_num,
    coalesce(sent['bestBid']::DOUBLE[], [best_bid])[1] AS best_bid,
    coalesce(sent['outcomes'], [outcomes])[1] AS outcomes,
    if(is_fed,
        coalesce(json_transform(TRY_CAST(item ->> 'clobTokenIds' AS JSON), '["VARCHAR"]'), []),
        clob_token_ids) AS clob_token_ids,
    if(is_fed, instants['endDate'], end_date) AS end_date,
    if(is_fed, instants['closedTime'], closed_time) AS closed_time,
    if(is_fed, {{default_run_time}}, scraped_at) AS scraped_at,
    coalesce(created_in_db, {{default_run_time}}) AS created_in_db
FROM merged
