SELECT r.race_key, r.* EXCLUDE (race_key),
       coalesce(finish_position, 999) AS position_order,
       status_text = 'Finished' AS is_classified_finish,
       finish_position = 1 AS is_win, finish_position <= 3 AS is_podium,
       (points > 0) IS TRUE AS is_points_scorer, grid_position = 1 AS is_pole,
       (status_text = 'Finished' OR status_text LIKE '+%Lap%') IS NOT TRUE AS is_dnf,
       d.circuit_key, d.race_date
FROM stg_results r LEFT JOIN dim_race d ON d.race_key = r.race_key
