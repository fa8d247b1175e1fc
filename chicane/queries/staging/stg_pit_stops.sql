SELECT md5(concat_ws('-', season, round, coalesce(driver_id, '_null_'),
                     coalesce(stop::TEXT, '_null_'))) AS pit_stop_key,
       md5(season || '-' || round) AS race_key, md5(coalesce(driver_id, '_null_')) AS driver_key,
       season AS season_year, round AS round_number, driver_id, stop AS stop_number,
       lap AS lap_number, time_of_day, if(isnan(duration_s), NULL, duration_s) AS duration_seconds
FROM raw_pit_stops
