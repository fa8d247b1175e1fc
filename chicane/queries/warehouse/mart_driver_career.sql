SELECT d.driver_key, d.driver_id, full_name, driver_code, nationality,
       min(season_year) AS first_season, max(season_year) AS last_season,
       count(DISTINCT season_year) AS seasons_contested, count(*) AS race_entries,
       (SELECT count(*) FROM raw_standings s
        WHERE championship = 'driver' AND position = 1 AND s.driver_id = d.driver_id)
           AS championships,
       count(*) FILTER (is_win) AS wins, count(*) FILTER (is_podium) AS podiums,
       count(*) FILTER (is_pole) AS poles, count(*) FILTER (is_points_scorer) AS points_finishes,
       count(*) FILTER (is_dnf) AS dnfs, sum(points) AS career_points,
       floor(10000 * wins / race_entries + 0.5) / 10000 AS win_rate,
       floor(10000 * podiums / race_entries + 0.5) / 10000 AS podium_rate
FROM dim_driver d JOIN fct_race_results USING (driver_key)
GROUP BY 1, 2, 3, 4, 5
