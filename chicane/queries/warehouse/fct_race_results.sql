SELECT result_key, race_key, driver_key, constructor_key, circuit_key, status_key, season_year,
       round_number, race_date, car_number, grid_position, finish_position, position_order,
       position_text, points, laps_completed, race_time_millis, fastest_lap_rank,
       fastest_lap_number, fastest_lap_time, is_classified_finish, is_win, is_podium,
       is_points_scorer, is_pole, is_dnf
FROM results_enriched
