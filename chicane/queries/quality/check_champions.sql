WITH titles AS (
    SELECT season_year, count(*) FILTER (is_champion) AS champion_rows,
           min(points) FILTER (is_champion) AS champion_points, max(points) AS max_points
    FROM fct_driver_standings
    GROUP BY ALL
)
SELECT 'one_champion' AS rule_name, * FROM titles WHERE champion_rows <> 1
UNION ALL
SELECT 'champion_max_points', * FROM titles WHERE champion_points < max_points
