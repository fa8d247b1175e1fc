SELECT year, held.round, driver,
       sum(if(r.round = held.round, points, 0)) AS round_points,
       sum(if(r.round <= held.round, points, 0)) AS cumulative_points
FROM (SELECT DISTINCT year, round FROM championship_results) held
JOIN championship_results r USING (year)
GROUP BY ALL
