-- An expression: the run time of a job that is given none.
TIMESTAMPTZ '2025-07-04 00:00:00+00'
