SELECT season_year, driver_id,
       CASE WHEN published_points IS NULL THEN 'no_standing'
            WHEN race_points IS NULL THEN 'no_results'
            WHEN race_wins <> published_wins THEN 'wins_differ'
            WHEN abs(race_points - published_points) > 0.001 THEN 'points_differ' END AS finding,
       race_points, published_points, race_wins, published_wins
FROM (
    SELECT season_year, driver_id, sum(coalesce(points, 0)) AS race_points,
           count(*) FILTER (finish_position = 1) AS race_wins
    FROM dedupe_results
    GROUP BY ALL
)
FULL JOIN (
    SELECT season_year, driver_id, max(coalesce(points, 0)) AS published_points,
           max(coalesce(wins, 0)) AS published_wins
    FROM stg_driver_standings
    GROUP BY ALL
) USING (season_year, driver_id)
WHERE finding IS NOT NULL AND driver_id IS NOT NULL
