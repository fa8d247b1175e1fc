SELECT split_part(feed, '_', 1) AS championship,
       TRY_CAST(split_part(prefix, '_', 1) AS BIGINT) AS season, round,
       CASE WHEN championship = 'driver' THEN e ->> '$.Driver.driverId' END AS driver_id,
       CASE WHEN championship = 'driver' THEN e ->> '$.Constructors[#-1].constructorId'
            ELSE e ->> '$.Constructor.constructorId' END AS constructor_id,
       TRY_CAST(regexp_extract(e ->> 'position', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS position,
       TRY_CAST(regexp_extract(e ->> 'points', '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) AS points,
       TRY_CAST(regexp_extract(e ->> 'wins', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS wins
FROM page_entries
WHERE feed LIKE '%standings'
