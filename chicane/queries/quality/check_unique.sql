WITH keys(table_name, key_value) AS (
    SELECT 'seasons', season::TEXT FROM ingest_seasons
    UNION ALL SELECT 'circuits', circuit_id FROM ingest_circuits
    UNION ALL SELECT 'drivers', driver_id FROM ingest_drivers
    UNION ALL SELECT 'constructors', constructor_id FROM ingest_constructors
    UNION ALL SELECT 'status', status FROM ingest_status
    UNION ALL SELECT 'races', season || '-' || round FROM ingest_races
    UNION ALL SELECT 'fct_race_results', result_key FROM fct_race_results
    UNION ALL SELECT 'fct_qualifying', qualifying_key FROM fct_qualifying
    UNION ALL SELECT 'fct_pit_stops', pit_stop_key FROM fct_pit_stops
    UNION ALL SELECT 'fct_driver_standings', driver_standing_key FROM fct_driver_standings
    UNION ALL
    SELECT 'fct_constructor_standings', constructor_standing_key FROM fct_constructor_standings
    UNION ALL SELECT 'mart_driver_career', driver_key FROM mart_driver_career
    UNION ALL SELECT 'mart_constructor_career', constructor_key FROM mart_constructor_career
    UNION ALL SELECT 'mart_season_summary', season_year::TEXT FROM mart_season_summary
)
SELECT *, count(key_value) AS occurrences FROM keys GROUP BY ALL HAVING occurrences > 1
