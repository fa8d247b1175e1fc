SELECT 'mart_driver_career' AS table_name, driver_id AS entity, full_name AS label,
       race_entries AS races
FROM mart_driver_career
UNION ALL
SELECT 'mart_constructor_career', constructor_id, constructor_name, races_entered
FROM mart_constructor_career
UNION ALL
SELECT 'mart_season_summary', season_year::TEXT, champion_driver, races FROM mart_season_summary
