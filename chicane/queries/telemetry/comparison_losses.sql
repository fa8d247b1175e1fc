-- The time lost in each corner of every comparison.
WITH bounds AS (
    SELECT *, unnest([-1, 1]) AS sign, unnest([start_distance, end_distance]) AS bound
    FROM comparison_segments
), bracketed AS (
    SELECT bounds.*,
           max({t: time_ms, d: distance, v: delta_s}) FILTER (distance <= bound) AS a,
           min({t: time_ms, d: distance, v: delta_s}) FILTER (distance > bound) AS b
    FROM bounds JOIN comparison_traces USING (id)
    GROUP BY ALL
)
SELECT id, pair_id, session_id, comp_driver, corner_order, corner, corner_distance,
       sum(sign * coalesce(a.v + (b.v - a.v) * (bound - a.d) / (b.d - a.d), a.v, b.v))
           AS time_lost_s
FROM bracketed
GROUP BY ALL
