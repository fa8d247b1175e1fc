SELECT DISTINCT ON (season)
       md5(season::TEXT) AS season_key, season AS season_year,
       floor(season / 10)::BIGINT * 10 AS decade,
       ['Early (1950–1979)', 'Turbo & V10 (1980–1999)', 'V8/V10 modern (2000–2013)',
        'Hybrid era (2014–)']
           [1 + (season >= 1980)::INT + (season >= 2000)::INT + (season >= 2014)::INT] AS era,
       url AS wikipedia_url
FROM ingest_seasons JOIN api_pages USING (fetch_id)
WHERE season IS NOT NULL
ORDER BY fetched_at DESC, fetch_id DESC, place DESC
