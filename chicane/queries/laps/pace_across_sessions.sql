SELECT year, round, r.driver, s.session_type, rank AS race_rank, count(lap_time_ms) AS quick_laps,
       median(lap_time_ms / 1000) AS median_lap_s
FROM numeric_results r
JOIN race_sessions race USING (session_id)
JOIN race_sessions s USING (year, round)
LEFT JOIN quick_laps q ON q.session_id = s.session_id AND q.driver = r.driver
WHERE race.session_type = 'R' AND rank <= 2 AND s.session_type IN ('Q', 'S', 'R')
GROUP BY ALL
