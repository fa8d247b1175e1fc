-- One stretch of the benchmark lap per comparison and corner.
SELECT id, pair_id, session_id, comp_driver, corner_order, corner, corner_distance,
       coalesce((lag(corner_distance) OVER track + corner_distance) / 2, low) AS start_distance,
       coalesce((lead(corner_distance) OVER track + corner_distance) / 2, high) AS end_distance
FROM (SELECT id, min(distance) AS low, max(distance) AS high FROM comparison_traces GROUP BY id)
JOIN compared_laps USING (id)
JOIN track_corners USING (session_id)
WINDOW track AS (PARTITION BY id ORDER BY corner_order)
