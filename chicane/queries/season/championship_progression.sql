WITH leaders AS (
    SELECT year, driver, first(team ORDER BY round) AS team, sum(points) AS final_points,
           (row_number() OVER (PARTITION BY year ORDER BY final_points DESC, driver))::INT AS rank
    FROM championship_results
    GROUP BY 1, 2
)
SELECT year, driver, round, team, rank, c.cumulative_points, final_points
FROM leaders JOIN cumulative_points c USING (year, driver)
WHERE rank <= 8
