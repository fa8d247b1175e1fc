-- The delta at every benchmark sample of every comparison, by searching the whole compared lap.
WITH measured AS (
    SELECT *, max(distance) OVER (PARTITION BY session_id, driver, lap_number) AS length
    FROM lap_samples
    QUALIFY length > 0
), bracketed AS (
    SELECT id, r.time_ms, r.distance, r.distance / r.length AS share,
           (c.lap_time_ms - r.lap_time_ms) / 1000 AS lap_gap_s,
           max({t: c.time_ms, d: c.distance / c.length})
               FILTER (c.distance / c.length <= r.distance / r.length) AS a,
           min({t: c.time_ms, d: c.distance / c.length})
               FILTER (c.distance / c.length > r.distance / r.length) AS b
    FROM compared_laps p
    JOIN measured r
        ON r.session_id = p.session_id AND r.driver = ref_driver AND r.lap_number = ref_lap
    JOIN measured c
        ON c.session_id = p.session_id AND c.driver = comp_driver AND c.lap_number = comp_lap
    GROUP BY ALL
)
SELECT id, time_ms, distance,
       (coalesce(a.t + (b.t - a.t) * (share - a.d) / (b.d - a.d), a.t, b.t) - time_ms) / 1000
           AS delta_s,
       lap_gap_s
FROM bracketed
