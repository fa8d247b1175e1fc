-- Staged qualifying with each segment's time in seconds.
WITH parsed AS (
    SELECT *, [
        coalesce(TRY_CAST(t.m AS DOUBLE), 0) * 60 + TRY_CAST(t.s AS DOUBLE)
        FOR t IN [
            regexp_extract(q, '^ *(?:([0-9]+):)?([0-9.]+) *$', ['m', 's'])
            FOR q IN [q1_time, q2_time, q3_time]
        ]
    ] AS seconds
    FROM stg_qualifying
)
SELECT * EXCLUDE (seconds), seconds[1] AS q1_seconds, seconds[2] AS q2_seconds,
       seconds[3] AS q3_seconds, list_min(seconds) AS best_qualifying_seconds
FROM parsed
