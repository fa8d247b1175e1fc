-- The rows of the four measured facts, stacked.
SELECT 'result' AS fact, driver_id, season_year, race_key, status_key, is_win, is_podium, is_pole,
       is_dnf, points
FROM results_enriched
UNION ALL BY NAME
SELECT 'qualifying' AS fact, driver_id, season_year, race_key, best_qualifying_seconds
FROM timed_qualifying
UNION ALL BY NAME
SELECT 'stop' AS fact, driver_id, season_year, race_key, duration_seconds FROM stg_pit_stops
UNION ALL BY NAME
SELECT 'standing' AS fact, driver_id, season_year, championship_position = 1 AS is_champion
FROM stg_driver_standings
