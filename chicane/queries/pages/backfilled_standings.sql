SELECT * FROM ingest_standings WHERE season BETWEEN 1950 AND 2026
