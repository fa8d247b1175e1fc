SELECT year, round, list(driver ORDER BY driver) AS drivers,
       list(c.cumulative_points ORDER BY driver) AS totals
FROM cumulative_points c
GROUP BY ALL
