SELECT y.year, rounds, d.driver AS leader, d.team AS leader_team, d.points AS leader_points,
       c.team AS top_team, c.points AS top_team_points,
       (SELECT count(*) FROM teammate_battles b WHERE b.year = y.year) AS battles
FROM (SELECT year, count(DISTINCT round) AS rounds FROM championship_results GROUP BY ALL) y
LEFT JOIN driver_standings d ON d.year = y.year AND d.rank = 1
LEFT JOIN constructor_standings c ON c.year = y.year AND c.rank = 1
