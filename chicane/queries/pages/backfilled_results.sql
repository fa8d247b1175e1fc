SELECT * FROM ingest_results WHERE season BETWEEN 1950 AND 2026
