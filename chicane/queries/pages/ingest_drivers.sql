SELECT item ->> 'driverId' AS driver_id,
       TRY_CAST(regexp_extract(item ->> 'permanentNumber', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
           AS permanent_number,
       item ->> 'code' AS code, item ->> 'givenName' AS given_name,
       item ->> 'familyName' AS family_name, item ->> 'dateOfBirth' AS date_of_birth,
       item ->> 'nationality' AS nationality, item ->> 'url' AS url, file_name, fetch_id, place
FROM page_items
WHERE feed = 'drivers'
