SELECT md5(coalesce(driver_id, '_null_')) AS driver_key, driver_id, permanent_number,
       code AS driver_code, given_name, family_name,
       TRY_CAST(regexp_extract(date_of_birth, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
           AS date_of_birth,
       nationality, url AS wikipedia_url, given_name || ' ' || family_name AS full_name
FROM ingest_drivers
