SELECT driver_id, season_year, count(*) FILTER (fact = 'result') AS race_entries,
       count(*) FILTER (is_win) AS wins, count(*) FILTER (is_podium) AS podiums,
       count(*) FILTER (is_pole) AS poles, sum(points) AS points, count(*) FILTER (is_dnf) AS dnfs,
       wins / nullif(race_entries, 0) AS win_rate, avg((NOT is_dnf)::INT) AS finish_rate,
       count(*) FILTER (is_champion) AS championships, avg(duration_seconds) AS avg_pit_stop_s,
       min(best_qualifying_seconds) AS pole_time_s
FROM fact_rows
WHERE driver_id IS NOT NULL
GROUP BY 1, 2
