SELECT md5(coalesce(status, '_null_')) AS status_key, status_id, status AS status_text,
       count AS occurrence_count
FROM ingest_status
