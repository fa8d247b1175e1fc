SELECT * EXCLUDE (driver_id, constructor_id) FROM timed_qualifying
