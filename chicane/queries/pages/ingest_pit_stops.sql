WITH stops AS (
    SELECT TRY_CAST(split_part(prefix, '_', 1) AS BIGINT) AS season,
           TRY_CAST(split_part(prefix, '_', 2) AS BIGINT) AS round,
           e ->> 'driverId' AS driver_id,
           TRY_CAST(regexp_extract(e ->> 'stop', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS stop,
           TRY_CAST(regexp_extract(e ->> 'lap', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS lap,
           e ->> 'time' AS time_of_day,
           TRY_CAST(regexp_extract(e ->> 'duration', '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE)
               AS duration_s
    FROM page_entries
    WHERE feed = 'pit_stops'
)
SELECT * FROM stops SEMI JOIN ingest_races USING (season, round) WHERE season >= 2011
