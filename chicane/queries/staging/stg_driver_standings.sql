SELECT md5(season || '-' || coalesce(driver_id, '_null_')) AS driver_standing_key,
       md5(season::TEXT) AS season_key, md5(coalesce(driver_id, '_null_')) AS driver_key,
       md5(coalesce(constructor_id, '_null_')) AS constructor_key,
       season AS season_year, round AS final_round, driver_id, constructor_id,
       position AS championship_position, if(isnan(points), NULL, points) AS points, wins
FROM raw_standings
WHERE championship = 'driver'
