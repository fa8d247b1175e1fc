SELECT session_id, driver, lap_number, rank, lap_time_ms / 1000 AS lap_time_s
FROM timed_laps JOIN numeric_results USING (session_id, driver)
WHERE session_quick AND rank <= 5
