WITH declared(check_kind, table_name, subject) AS (
    SELECT 'unique', unnest([
        'seasons', 'circuits', 'drivers', 'constructors', 'status', 'races', 'fct_race_results',
        'fct_qualifying', 'fct_pit_stops', 'fct_driver_standings', 'fct_constructor_standings',
        'mart_driver_career', 'mart_constructor_career', 'mart_season_summary'
    ]), 'key'
    UNION ALL
    SELECT kind, name, unnest(subjects) FROM (VALUES
        ('not_null', 'seasons', ['season']),
        ('not_null', 'circuits', ['circuitId']),
        ('not_null', 'drivers', ['driverId']),
        ('not_null', 'constructors', ['constructorId']),
        ('not_null', 'status', ['status']),
        ('not_null', 'races', ['season', 'round']),
        ('not_null', 'dim_driver', ['full_name']),
        ('not_null', 'mart_driver_career', ['full_name']),
        ('not_null', 'dim_constructor', ['constructor_name']),
        ('not_null', 'mart_constructor_career', ['constructor_name']),
        ('relationships', 'dim_race', ['season_key', 'circuit_key']),
        ('relationships', 'fct_race_results',
         ['race_key', 'driver_key', 'constructor_key', 'circuit_key', 'status_key']),
        ('relationships', 'fct_qualifying', ['race_key', 'driver_key']),
        ('relationships', 'fct_pit_stops', ['race_key', 'driver_key']),
        ('relationships', 'fct_driver_standings', ['season_key', 'driver_key']),
        ('relationships', 'fct_constructor_standings', ['season_key', 'constructor_key']),
        ('values', 'dim_circuit', ['latitude', 'longitude']),
        ('values', 'fct_race_results', ['points', 'grid_position']),
        ('values', 'fct_pit_stops', ['duration_seconds']),
        ('values', 'mart_driver_career', ['wins', 'win_rate']),
        ('values', 'dim_season', ['era']),
        ('values', 'dim_status', ['status_group']),
        ('champions', 'fct_driver_standings', ['one_champion', 'champion_max_points'])
    ) t(kind, name, subjects)
), found(check_kind, table_name, subject, n) AS (
    SELECT 'unique', table_name, 'key', 1 FROM check_unique
    UNION ALL SELECT 'not_null', table_name, column_name, row_count FROM check_not_null
    UNION ALL SELECT 'relationships', table_name, column_name, row_count FROM check_relationships
    UNION ALL SELECT 'values', table_name, column_name, 1 FROM check_values
    UNION ALL SELECT 'champions', 'fct_driver_standings', rule_name, 1 FROM check_champions
)
SELECT check_kind, table_name, subject, coalesce(sum(n), 0)::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN subject = 'duration_seconds' THEN 'warn'
            ELSE 'fail' END AS outcome
FROM declared LEFT JOIN found USING (check_kind, table_name, subject)
GROUP BY 1, 2, 3
