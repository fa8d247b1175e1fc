SELECT md5(coalesce(constructor_id, '_null_')) AS constructor_key,
       * EXCLUDE (file_name, fetch_id, place)
         RENAME (name AS constructor_name, url AS wikipedia_url)
FROM ingest_constructors
