WITH turned AS (
    SELECT session_id, time_ms, minisector,
           radians(CASE WHEN NOT isnan(rotation_deg) THEN rotation_deg ELSE 0 END) AS a,
           x * cos(a) - y * sin(a) AS x_start, x * sin(a) + y * cos(a) AS y_start
    FROM minisector_samples LEFT JOIN race_sessions USING (session_id)
    WHERE rank = 1
)
SELECT session_id, (row_number() OVER lap)::INT AS segment, minisector, fastest_driver,
       x_start, y_start, lead(x_start) OVER lap AS x_end, lead(y_start) OVER lap AS y_end
FROM turned JOIN minisector_dominance USING (session_id, minisector)
WINDOW lap AS (PARTITION BY session_id ORDER BY time_ms)
QUALIFY segment < count(*) OVER (PARTITION BY session_id)
