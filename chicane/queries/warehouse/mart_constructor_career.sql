SELECT c.constructor_key, c.constructor_id, constructor_name, nationality,
       min(season_year) AS first_season, max(season_year) AS last_season,
       count(DISTINCT season_year) AS seasons_contested, count(DISTINCT race_key) AS races_entered,
       (SELECT count(*) FROM raw_standings s
        WHERE championship = 'constructor' AND position = 1
          AND s.constructor_id = c.constructor_id) AS championships,
       count(DISTINCT race_key) FILTER (is_win) AS wins,
       count(*) FILTER (is_podium) AS podium_finishes, count(*) FILTER (is_pole) AS poles,
       sum(points) AS career_points
FROM dim_constructor c JOIN fct_race_results USING (constructor_key)
GROUP BY 1, 2, 3, 4
