WITH line_ups AS (
    SELECT year, team, first(driver ORDER BY round, position, driver) AS driver1,
           if(driver1 = min(driver), max(driver), min(driver)) AS driver2
    FROM championship_results
    WHERE team IS NOT NULL
    GROUP BY 1, 2
    HAVING count(DISTINCT driver) = 2
), races AS (
    SELECT year, team, driver1, driver2, round,
           any_value(r) FILTER (driver = driver1) AS one,
           any_value(r) FILTER (driver = driver2) AS two
    FROM line_ups JOIN championship_results r USING (year, team)
    GROUP BY ALL
)
SELECT year, team, driver1, driver2,
       count(*) FILTER (one.position < two.position) AS race_d1,
       count(*) FILTER (two.position < one.position) AS race_d2,
       count(*) FILTER (one.grid < two.grid) AS quali_d1,
       count(*) FILTER (two.grid < one.grid) AS quali_d2,
       trunc(sum(one.points))::BIGINT AS points_d1, trunc(sum(two.points))::BIGINT AS points_d2
FROM races
GROUP BY ALL
