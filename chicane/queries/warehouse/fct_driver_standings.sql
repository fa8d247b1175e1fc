SELECT * EXCLUDE (driver_id, constructor_id), championship_position = 1 AS is_champion
FROM stg_driver_standings
