SELECT DISTINCT ON (status)
       md5(status) AS status_key, status_id, status AS status_text, count AS occurrence_count,
       if(status LIKE '+%Lap%', 'Lapped', coalesce(g.status_group, 'Other')) AS status_group
FROM ingest_status JOIN api_pages USING (fetch_id) LEFT JOIN status_groups g USING (status)
WHERE status IS NOT NULL
ORDER BY fetched_at DESC, fetch_id DESC, place DESC
