-- An expression: the instant that `text` names, or null if it is no ISO date.
date_trunc('millisecond', TRY_CAST(
    CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN text || ' 00:00:00Z'
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?') THEN text || 'Z'
        WHEN regexp_full_match(text,
            '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:\d\d)?)')
            THEN text
    END AS TIMESTAMPTZ))
