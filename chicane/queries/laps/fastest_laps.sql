SELECT session_id, driver, lap_number, lap_time_ms, compound, tyre_life,
       (row_number() OVER (PARTITION BY session_id ORDER BY lap_time_ms, driver))::INT AS rank,
       rank <= 3 AND session_quick AS top_three
FROM (SELECT DISTINCT ON (session_id, driver) * FROM timed_laps ORDER BY lap_time_ms, lap_number)
