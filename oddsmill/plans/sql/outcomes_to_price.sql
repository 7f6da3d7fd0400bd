-- The outcomes that the price stage of a full load starts from.
SELECT token_id, coalesce(outcome_id, max(outcome_id) OVER () + row_number() OVER ()) AS outcome_id
FROM {{merged_outcomes}}
