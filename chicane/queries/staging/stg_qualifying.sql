SELECT md5(season || '-' || round || '-' || driver_id) AS qualifying_key,
       md5(season || '-' || round) AS race_key, md5(driver_id) AS driver_key,
       md5(constructor_id) AS constructor_key,
       * RENAME (season AS season_year, round AS round_number, position AS qualifying_position,
                 q1 AS q1_time, q2 AS q2_time, q3 AS q3_time)
FROM raw_qualifying
