SELECT md5(race || '-' || coalesce(driver_id, '_null_')) AS result_key, md5(race) AS race_key,
       md5(coalesce(driver_id, '_null_')) AS driver_key,
       md5(coalesce(constructor_id, '_null_')) AS constructor_key,
       md5(coalesce(status_text, '_null_')) AS status_key,
       * EXCLUDE (race)
FROM (
    SELECT *, season_year || '-' || coalesce(round_number::TEXT, '_null_') AS race
    FROM dedupe_results
)
