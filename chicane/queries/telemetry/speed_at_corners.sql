WITH bracketed AS (
    SELECT session_id, driver, lap_number, corner_order, corner_distance,
           max(point) FILTER (distance <= corner_distance) AS a,
           min(point) FILTER (distance > corner_distance) AS b
    FROM (SELECT *, {t: time_ms, d: distance, v: speed} AS point FROM lap_samples)
    JOIN track_corners USING (session_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (a, b),
       coalesce(a.v + (b.v - a.v) * (corner_distance - a.d) / (b.d - a.d), a.v, b.v) AS speed,
       coalesce(a.t + (b.t - a.t) * (corner_distance - a.d) / (b.d - a.d), a.t, b.t) / 1000
           AS elapsed_s
FROM bracketed
