-- Each fact row with the era and host country that reach it.
SELECT f.*, coalesce(s.era, '(blank)') AS era, coalesce(r.country, '(blank)') AS country
FROM fact_rows f
LEFT JOIN dim_race r USING (race_key)
LEFT JOIN dim_season s ON s.season_year = if(fact = 'standing', f.season_year, r.season_year)
