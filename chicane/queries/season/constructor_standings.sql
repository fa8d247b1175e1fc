SELECT year, team, sum(points) AS points,
       (row_number() OVER (PARTITION BY year ORDER BY sum(points) DESC, team))::INT AS rank
FROM driver_standings
GROUP BY 1, 2
