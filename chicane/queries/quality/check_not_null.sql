WITH required(table_name, column_name, found_in, value) AS (
    SELECT 'seasons', 'season', file_name, season::TEXT FROM ingest_seasons
    UNION ALL SELECT 'circuits', 'circuitId', file_name, circuit_id FROM ingest_circuits
    UNION ALL SELECT 'drivers', 'driverId', file_name, driver_id FROM ingest_drivers
    UNION ALL
    SELECT 'constructors', 'constructorId', file_name, constructor_id FROM ingest_constructors
    UNION ALL SELECT 'status', 'status', file_name, status FROM ingest_status
    UNION ALL SELECT 'races', 'season', file_name, season::TEXT FROM ingest_races
    UNION ALL SELECT 'races', 'round', file_name, round::TEXT FROM ingest_races
    UNION ALL SELECT 'dim_driver', 'full_name', driver_id, full_name FROM dim_driver
    UNION ALL SELECT 'mart_driver_career', 'full_name', driver_id, full_name FROM mart_driver_career
    UNION ALL
    SELECT 'dim_constructor', 'constructor_name', constructor_id, constructor_name
    FROM dim_constructor
    UNION ALL
    SELECT 'mart_constructor_career', 'constructor_name', constructor_id, constructor_name
    FROM mart_constructor_career
)
SELECT table_name, column_name, found_in, count(*) AS row_count
FROM required
WHERE value IS NULL
GROUP BY ALL
