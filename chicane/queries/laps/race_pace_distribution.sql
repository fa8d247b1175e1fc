WITH boxed AS (
    SELECT session_id, driver, lap_time_ms AS ms,
           quantile_cont(lap_time_ms, [0.25, 0.5, 0.75])
               OVER (PARTITION BY session_id, driver) AS q,
           ms BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM timed_laps JOIN numeric_results USING (session_id, driver)
    WHERE session_quick AND rank <= 10
)
SELECT session_id, driver,
       (row_number() OVER (PARTITION BY session_id ORDER BY q[2], driver))::INT AS pace_rank,
       count(*) AS quick_laps, min(ms) FILTER (inside) / 1000 AS whisker_low_s,
       q[1] / 1000 AS q1_s, q[2] / 1000 AS median_s, q[3] / 1000 AS q3_s,
       max(ms) FILTER (inside) / 1000 AS whisker_high_s
FROM boxed
GROUP BY session_id, driver, q
HAVING count(*) >= 3
