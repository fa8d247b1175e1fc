WITH ranged(table_name, column_name, row_key, number, low, high) AS (
    SELECT 'dim_circuit', 'latitude', circuit_key, latitude, -90, 90 FROM dim_circuit
    UNION ALL SELECT 'dim_circuit', 'longitude', circuit_key, longitude, -180, 180 FROM dim_circuit
    UNION ALL SELECT 'fct_race_results', 'points', result_key, points, 0, 50 FROM fct_race_results
    UNION ALL
    SELECT 'fct_race_results', 'grid_position', result_key, grid_position, 0, 40
    FROM fct_race_results
    UNION ALL
    SELECT 'fct_pit_stops', 'duration_seconds', pit_stop_key, duration_seconds, 0, 600
    FROM fct_pit_stops
    UNION ALL SELECT 'mart_driver_career', 'wins', driver_key, wins, 0, 200 FROM mart_driver_career
    UNION ALL
    SELECT 'mart_driver_career', 'win_rate', driver_key, win_rate, 0, 1 FROM mart_driver_career
)
SELECT table_name, column_name, row_key, number AS bad_number, NULL::TEXT AS bad_text,
       if(column_name = 'duration_seconds', 'warn', 'error') AS severity
FROM ranged
WHERE number < low OR number > high
UNION ALL
SELECT 'dim_status', 'status_group', status_key, NULL, status_group, 'error'
FROM dim_status
WHERE status_group NOT IN ('Finished', 'Lapped', 'Collision', 'Mechanical', 'Disqualified',
                           'Did Not Start', 'Not Classified', 'Other')
