SELECT era, country, count(*) FILTER (fact = 'result') AS race_entries,
       count(*) FILTER (is_win) AS wins, count(*) FILTER (is_dnf) AS dnfs, sum(points) AS points,
       avg((NOT is_dnf)::INT) AS finish_rate, avg(duration_seconds) AS avg_pit_stop_s,
       min(best_qualifying_seconds) AS pole_time_s,
       (SELECT count(*) FROM fact_rows_by_era t WHERE t.is_champion AND t.era = f.era)
           AS championships
FROM fact_rows_by_era f LEFT JOIN dim_status USING (status_key)
WHERE fact <> 'standing' AND (status_group = 'Did Not Start') IS NOT TRUE
GROUP BY 1, 2
