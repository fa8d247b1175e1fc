WITH strategies AS (
    SELECT race_key, driver_key, count(*) AS made,
           CASE WHEN bool_and(seconds IS NOT NULL) THEN sum(seconds) END AS pit_time
    FROM (
        SELECT race_key, driver_key, stop_number, max(duration_seconds) AS seconds
        FROM fct_pit_stops
        WHERE stop_number IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT circuit_id, coalesce(made, 0) AS stops, count(*) AS finishers,
       count(*) FILTER (is_win) AS wins, count(*) FILTER (is_podium) AS podiums,
       avg(grid_position - finish_position) AS mean_places_gained, avg(pit_time) AS mean_pit_time_s
FROM fct_race_results
JOIN dim_circuit USING (circuit_key)
LEFT JOIN strategies USING (race_key, driver_key)
WHERE NOT is_dnf AND race_key IN (SELECT race_key FROM fct_pit_stops)
GROUP BY ALL
