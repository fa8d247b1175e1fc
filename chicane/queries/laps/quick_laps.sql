SELECT session_id, driver, lap_number, lap_time_ms, driver_best_ms, session_best_ms, session_quick
FROM timed_laps
WHERE driver_quick
