-- Each result on the current pages, with its place in its file.
SELECT file_name, fetch_id,
       (row_number() OVER (PARTITION BY file_name ORDER BY place, inner_place))::INT AS entry,
       season, round,
       e ->> '$.Driver.driverId' AS driver_id,
       e ->> '$.Constructor.constructorId' AS constructor_id,
       TRY_CAST(regexp_extract(e ->> 'number', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS car_number,
       TRY_CAST(regexp_extract(e ->> 'grid', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS grid,
       TRY_CAST(regexp_extract(e ->> 'position', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS position,
       e ->> 'positionText' AS position_text,
       TRY_CAST(regexp_extract(e ->> 'points', '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) AS points,
       TRY_CAST(regexp_extract(e ->> 'laps', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS laps,
       e ->> 'status' AS status,
       TRY_CAST(regexp_extract(e ->> '$.Time.millis', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
           AS time_millis,
       TRY_CAST(regexp_extract(e ->> '$.FastestLap.rank', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
           AS fastest_lap_rank,
       TRY_CAST(regexp_extract(e ->> '$.FastestLap.lap', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
           AS fastest_lap_number,
       e ->> '$.FastestLap.Time.time' AS fastest_lap_time
FROM page_entries
WHERE feed = 'results'
