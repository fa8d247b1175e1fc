SELECT md5(coalesce(season::TEXT, '_null_') || '-' || coalesce(round::TEXT, '_null_')) AS race_key,
       md5(coalesce(season::TEXT, '_null_')) AS season_key,
       md5(coalesce(circuit_id, '_null_')) AS circuit_key,
       season AS season_year, round AS round_number, race_name, circuit_id,
       TRY_CAST(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS race_date,
       time AS race_time_utc, url AS wikipedia_url
FROM ingest_races
