SELECT year, session_type, round, event_name
FROM race_sessions ANTI JOIN session_results USING (session_id)
WHERE session_type IN ('R', 'S') AND round >= 1
