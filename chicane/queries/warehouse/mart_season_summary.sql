SELECT *
FROM (
    SELECT season_year, count(DISTINCT coalesce(round_number::TEXT, '_null_')) AS races,
           count(DISTINCT coalesce(driver_id, '_null_')) AS drivers,
           count(DISTINCT coalesce(constructor_id, '_null_')) AS constructors
    FROM dedupe_results
    GROUP BY ALL
)
LEFT JOIN (
    SELECT season AS season_year, full_name AS champion_driver
    FROM raw_standings JOIN dim_driver USING (driver_id)
    WHERE championship = 'driver' AND position = 1
) USING (season_year)
LEFT JOIN (
    SELECT season AS season_year, constructor_name AS champion_constructor
    FROM raw_standings JOIN dim_constructor USING (constructor_id)
    WHERE championship = 'constructor' AND position = 1
) USING (season_year)
