SELECT DISTINCT ON (driver_id)
       md5(driver_id) AS driver_key, driver_id, code AS driver_code, permanent_number,
       given_name, family_name, given_name || ' ' || family_name AS full_name,
       TRY_CAST(regexp_extract(date_of_birth, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
           AS date_of_birth,
       nationality, url AS wikipedia_url
FROM ingest_drivers JOIN api_pages USING (fetch_id)
WHERE driver_id IS NOT NULL
ORDER BY fetched_at DESC, fetch_id DESC, place DESC
