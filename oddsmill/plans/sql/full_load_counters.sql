-- The run record of a full load, without its duration.
WITH markets AS (SELECT * FROM {{screened_market_objects}} WHERE kind = 'market'),
later_events AS MATERIALIZED {{events_to_read}},
later_outcomes AS MATERIALIZED {{outcomes_to_price}}
SELECT * FROM (
    WITH stored_events AS (FROM later_events), stored_outcomes AS (FROM later_outcomes),
    responses AS {{price_responses}}
    SELECT 'all' AS run_type, 'completed' AS status,
        (SELECT count(*) FROM markets WHERE reason IS NULL) AS markets_scraped,
        (SELECT coalesce(sum(json_array_length(TRY_CAST(item ->> 'outcomes' AS JSON))), 0)::BIGINT
            FROM markets WHERE reason IS NULL) AS outcomes_scraped,
        (SELECT count(*) FROM {{screened_comments}} WHERE reason IS NULL) AS comments_scraped,
        (SELECT count(DISTINCT outcome_id) FROM responses WHERE succeeded) AS tokens_processed,
        (SELECT count(*) FROM {{new_prices}}) AS points_stored,
        (SELECT count(reason) FROM markets)
            + (SELECT count(DISTINCT seq) FROM market_feed WHERE fetch_error IS NOT NULL)
            + (SELECT count(*) FROM responses WHERE NOT succeeded) AS error_count
)
