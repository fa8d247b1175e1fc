SELECT md5(coalesce(season::TEXT, '_null_')) AS season_key, season AS season_year,
       url AS wikipedia_url
FROM ingest_seasons
