-- Each landing with its feed, whether it is its file's latest, and its JSON if it is readable.
SELECT fetch_id, file_name, fetched_at,
       split_part(file_name, '__', 1) AS prefix,
       CASE
           WHEN prefix IN ('seasons', 'circuits', 'drivers', 'constructors', 'status', 'races')
               THEN prefix
           WHEN prefix ~ '[0-9]+_results' THEN 'results'
           WHEN prefix ~ '[0-9]+_qualifying' THEN 'qualifying'
           WHEN prefix ~ '[0-9]+_[0-9]+_pitstops' THEN 'pit_stops'
           WHEN prefix ~ '[0-9]+_driverStandings' THEN 'driver_standings'
           WHEN prefix ~ '[0-9]+_constructorStandings' THEN 'constructor_standings'
           ELSE 'unknown'
       END AS feed,
       row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
           AS is_latest,
       CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body, '$.MRData') = 'OBJECT' THEN body -> '$.MRData' END
       END AS page
FROM api_pages
