SELECT item ->> 'constructorId' AS constructor_id, item ->> 'name' AS name,
       item ->> 'nationality' AS nationality, item ->> 'url' AS url, file_name, fetch_id, place
FROM page_items
WHERE feed = 'constructors'
