WITH fixes AS (
    SELECT DISTINCT session_id, driver, session_time_ms AS t, x, y
    FROM position_samples
    WHERE isfinite(x) AND isfinite(y)
)
SELECT s.* EXCLUDE (lap_time_ms, session_time_ms),
       coalesce(a.x + (b.x - a.x) * (session_time_ms - a.t) / (b.t - a.t), a.x, b.x) AS x,
       coalesce(a.y + (b.y - a.y) * (session_time_ms - a.t) / (b.t - a.t), a.y, b.y) AS y
FROM lap_samples s
ASOF LEFT JOIN fixes a
    ON a.session_id = s.session_id AND a.driver = s.driver AND s.session_time_ms >= a.t
ASOF LEFT JOIN fixes b
    ON b.session_id = s.session_id AND b.driver = s.driver AND s.session_time_ms < b.t
