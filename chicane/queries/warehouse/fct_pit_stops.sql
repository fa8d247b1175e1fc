SELECT * EXCLUDE (driver_id) FROM stg_pit_stops
