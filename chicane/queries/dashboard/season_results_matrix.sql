SELECT season_year, driver_id, list(round_number ORDER BY round_number) AS rounds,
       list(finish_position ORDER BY round_number) AS positions, sum(points) AS points
FROM dedupe_results
GROUP BY 1, 2
