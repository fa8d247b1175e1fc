-- Table, season, round and contender of every fact row on the current pages.
SELECT 'results' AS table_name, season, round, driver_id AS contender FROM ingest_results
UNION ALL SELECT 'qualifying', season, round, driver_id FROM ingest_qualifying
UNION ALL SELECT 'pit_stops', season, round, driver_id FROM ingest_pit_stops
UNION ALL
SELECT championship || '_standings', season, round,
       if(championship = 'driver', driver_id, constructor_id)
FROM ingest_standings
