SELECT md5(coalesce(circuit_id, '_null_')) AS circuit_key,
       * EXCLUDE (file_name, fetch_id, place)
         RENAME (lat AS latitude, lng AS longitude, url AS wikipedia_url)
FROM ingest_circuits
