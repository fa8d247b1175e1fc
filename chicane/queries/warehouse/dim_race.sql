SELECT DISTINCT ON (season, round)
       md5(season || '-' || round) AS race_key, md5(season::TEXT) AS season_key,
       md5(coalesce(r.circuit_id, '_null_')) AS circuit_key,
       season AS season_year, round AS round_number, race_name,
       TRY_CAST(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS race_date,
       month(race_date)::INT AS race_month, circuit_name, locality, country, url AS wikipedia_url
FROM ingest_races r
JOIN api_pages USING (fetch_id)
LEFT JOIN dim_circuit c ON c.circuit_id = coalesce(r.circuit_id, '_null_')
WHERE season IS NOT NULL AND round IS NOT NULL
ORDER BY fetched_at DESC, fetch_id DESC, place DESC
