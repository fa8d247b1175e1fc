WITH times AS (
    SELECT session_id, driver, full_name, team, position, lap_time_ms,
           min(lap_time_ms) OVER (PARTITION BY session_id) AS pole_ms
    FROM fastest_laps
    JOIN numeric_results USING (session_id, driver)
    JOIN race_sessions USING (session_id)
    WHERE session_type IN ('Q', 'SQ')
)
SELECT session_id, driver,
       (row_number() OVER (PARTITION BY session_id ORDER BY lap_time_ms, driver))::INT AS rank,
       full_name, team, position AS grid_position, lap_time_ms / 1000 AS lap_time_s,
       (lap_time_ms - pole_ms) / 1000 AS gap_s,
       if(gap_s = 0, 'POLE', printf('+%.3fs', gap_s)) AS gap_label,
       printf('%d:%06.3f', pole_ms // 60000, pole_ms % 60000 / 1000) AS pole_time
FROM times
