SELECT DISTINCT ON (constructor_id)
       md5(constructor_id) AS constructor_key, constructor_id, name AS constructor_name,
       nationality, url AS wikipedia_url
FROM ingest_constructors JOIN api_pages USING (fetch_id)
WHERE constructor_id IS NOT NULL
ORDER BY fetched_at DESC, fetch_id DESC, place DESC
