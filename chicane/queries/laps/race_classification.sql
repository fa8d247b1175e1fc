SELECT session_id, driver, rank, position, full_name, team, points, status, time_ms
FROM numeric_results
