SELECT DISTINCT ON (circuit_id)
       md5(circuit_id) AS circuit_key, circuit_id, circuit_name, locality, country,
       lat AS latitude, lng AS longitude, url AS wikipedia_url
FROM ingest_circuits JOIN api_pages USING (fetch_id)
WHERE circuit_id IS NOT NULL
ORDER BY fetched_at DESC, fetch_id DESC, place DESC
