SELECT TRY_CAST(regexp_extract(item ->> 'season', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS season,
       item ->> 'url' AS url, file_name, fetch_id, place
FROM page_items
WHERE feed = 'seasons'
