-- Every valid fetched point.
SELECT outcome_id, epoch_ms(trunc(point.t * 1000)::BIGINT) AT TIME ZONE 'UTC' AS ts,
    point.p AS price, seq, place
FROM {{price_responses}}, unnest(points) WITH ORDINALITY AS t(point, place)
