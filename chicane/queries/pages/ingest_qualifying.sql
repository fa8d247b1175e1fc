SELECT season, round,
       e ->> '$.Driver.driverId' AS driver_id,
       e ->> '$.Constructor.constructorId' AS constructor_id,
       TRY_CAST(regexp_extract(e ->> 'position', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS position,
       e ->> 'Q1' AS q1, e ->> 'Q2' AS q2, e ->> 'Q3' AS q3
FROM page_entries
WHERE feed = 'qualifying'
