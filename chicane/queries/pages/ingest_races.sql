SELECT TRY_CAST(regexp_extract(item ->> 'season', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS season,
       TRY_CAST(regexp_extract(item ->> 'round', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS round,
       item ->> 'raceName' AS race_name, item ->> '$.Circuit.circuitId' AS circuit_id,
       item ->> 'date' AS date, item ->> 'time' AS time, item ->> 'url' AS url,
       file_name, fetch_id, place
FROM page_items
WHERE feed = 'races'
