SELECT year, session_type, round, event_name, country, driver, full_name, team, grid, position,
       points, status
FROM numeric_results JOIN race_sessions USING (session_id)
WHERE session_type IN ('R', 'S') AND round >= 1
