-- The price lines of known tokens, each with its valid points.
SELECT seq, run_id, outcome_id, succeeded, coalesce(list_filter(
    json_transform(if(succeeded, (response -> 'history'), NULL),
        '[{"t": "DOUBLE", "p": "DOUBLE"}]'),
    lambda point: point.t <> 0 AND point.p IS NOT NULL), []) AS points
FROM {{price_lines}} JOIN stored_outcomes ON token_id = request_key
