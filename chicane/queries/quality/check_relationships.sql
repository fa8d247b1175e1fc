WITH children AS (
    SELECT 'dim_race' AS table_name, season_key, circuit_key FROM dim_race
    UNION ALL BY NAME
    SELECT 'fct_race_results' AS table_name, race_key, driver_key, constructor_key, circuit_key,
           status_key
    FROM fct_race_results
    UNION ALL BY NAME
    SELECT 'fct_qualifying' AS table_name, race_key, driver_key FROM fct_qualifying
    UNION ALL BY NAME
    SELECT 'fct_pit_stops' AS table_name, race_key, driver_key FROM fct_pit_stops
    UNION ALL BY NAME
    SELECT 'fct_driver_standings' AS table_name, season_key, driver_key FROM fct_driver_standings
    UNION ALL BY NAME
    SELECT 'fct_constructor_standings' AS table_name, season_key, constructor_key
    FROM fct_constructor_standings
), parents(column_name, missing_key) AS (
    SELECT 'season_key', season_key FROM dim_season
    UNION ALL SELECT 'circuit_key', circuit_key FROM dim_circuit
    UNION ALL SELECT 'race_key', race_key FROM dim_race
    UNION ALL SELECT 'driver_key', driver_key FROM dim_driver
    UNION ALL SELECT 'constructor_key', constructor_key FROM dim_constructor
    UNION ALL SELECT 'status_key', status_key FROM dim_status
)
SELECT table_name, column_name, missing_key, count(*) AS row_count
FROM (UNPIVOT children ON COLUMNS('_key$') INTO NAME column_name VALUE missing_key)
ANTI JOIN parents USING (column_name, missing_key)
GROUP BY ALL
