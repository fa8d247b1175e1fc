WITH podiums AS (
    SELECT session_id, event_name, list(full_name ORDER BY r.rank) AS names,
           list(driver ORDER BY r.rank) AS codes, list(lap_time_ms ORDER BY r.rank) AS bests
    FROM numeric_results r
    JOIN race_sessions USING (session_id)
    LEFT JOIN fastest_laps USING (session_id, driver)
    WHERE session_type IN ('R', 'S')
    GROUP BY ALL
)
SELECT session_id, event_name, names[1] AS p1_name, names[2] AS p2_name, names[3] AS p3_name,
       codes[1] AS driver1, codes[2] AS driver2, (bests[1] - bests[2]) / 1000 AS lap_gap_s,
       (SELECT count(*) FROM lap_time_evolution WHERE session_id = p.session_id) AS evolution_rows,
       (SELECT count(*) FROM tyre_strategy WHERE session_id = p.session_id) AS strategy_rows,
       (SELECT count(*) FROM telemetry_comparison WHERE session_id = p.session_id) AS telemetry_rows
FROM podiums p
