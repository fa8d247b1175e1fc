SELECT * EXCLUDE (file_name, fetch_id, entry) FROM result_entries
