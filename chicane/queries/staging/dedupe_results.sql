SELECT season AS season_year, round AS round_number, driver_id, constructor_id, car_number,
       grid AS grid_position, position AS finish_position, position_text, points,
       laps AS laps_completed, status AS status_text, time_millis AS race_time_millis,
       fastest_lap_rank, fastest_lap_number, fastest_lap_time
FROM (SELECT * REPLACE (if(isnan(points), NULL, points) AS points) FROM raw_results)
QUALIFY 1 = row_number() OVER (
    PARTITION BY season, round, driver_id
    ORDER BY position, position_text, car_number, constructor_id, grid, points, laps, status,
             time_millis, fastest_lap_rank, fastest_lap_number, fastest_lap_time
)
