SELECT item ->> 'circuitId' AS circuit_id, item ->> 'circuitName' AS circuit_name,
       item ->> '$.Location.locality' AS locality, item ->> '$.Location.country' AS country,
       TRY_CAST(regexp_extract(item ->> '$.Location.lat', '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE)
           AS lat,
       TRY_CAST(regexp_extract(item ->> '$.Location.long', '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE)
           AS lng,
       item ->> 'url' AS url, file_name, fetch_id, place
FROM page_items
WHERE feed = 'circuits'
