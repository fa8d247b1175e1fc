-- Session results with their numbers read, and each driver's rank by official position.
SELECT *, (row_number() OVER (PARTITION BY session_id ORDER BY position, driver))::INT AS rank
FROM (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(grid, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) AS grid,
        TRY_CAST(regexp_extract(position, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) AS position,
        TRY_CAST(regexp_extract(points, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) AS points
    )
    FROM session_results
)
