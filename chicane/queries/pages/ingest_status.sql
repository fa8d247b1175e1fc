SELECT TRY_CAST(regexp_extract(item ->> 'statusId', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
           AS status_id,
       item ->> 'status' AS status,
       TRY_CAST(regexp_extract(item ->> 'count', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS count,
       file_name, fetch_id, place
FROM page_items
WHERE feed = 'status'
