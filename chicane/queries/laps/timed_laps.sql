-- Distinct timed laps, each set against its driver's and its session's best.
SELECT *, min(lap_time_ms) OVER (PARTITION BY session_id, driver) AS driver_best_ms,
       min(lap_time_ms) OVER (PARTITION BY session_id) AS session_best_ms,
       100 * lap_time_ms < 107 * driver_best_ms AS driver_quick,
       100 * lap_time_ms < 107 * session_best_ms AS session_quick
FROM (SELECT DISTINCT * FROM laps WHERE lap_time_ms IS NOT NULL)
