SELECT * EXCLUDE (constructor_id), championship_position = 1 AS is_champion
FROM stg_constructor_standings
