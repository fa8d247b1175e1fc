SELECT year, driver, team, sum(points) AS points,
       (row_number() OVER (PARTITION BY year ORDER BY sum(points) DESC, driver, team))::INT AS rank
FROM championship_results
WHERE team IS NOT NULL
GROUP BY 1, 2, 3
