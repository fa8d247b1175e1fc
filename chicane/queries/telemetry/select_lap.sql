SELECT pair_id, r.session_id, is_benchmark, r.driver, coalesce(lap::TEXT, 'fastest') AS choice,
       first(lap_number ORDER BY lap_time_ms, lap_number) AS lap_number,
       min(lap_time_ms) AS lap_time_ms
FROM (
    SELECT pair_id, session_id, unnest([true, false]) AS is_benchmark,
           unnest([ref_driver, comp_driver]) AS driver, unnest([ref_lap, comp_lap]) AS lap
    FROM lap_pairs
) r
LEFT JOIN timed_laps l
    ON l.session_id = r.session_id AND l.driver = r.driver AND (lap = lap_number) IS NOT FALSE
GROUP BY ALL
