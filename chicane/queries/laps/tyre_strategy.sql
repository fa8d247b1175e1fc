SELECT DISTINCT session_id, driver, lap_number, rank, stint,
       if(compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET'), compound, 'UNKNOWN')
           AS compound,
       lap_number - 1 AS span_start
FROM laps JOIN numeric_results USING (session_id, driver)
WHERE rank <= 10 AND compound IS NOT NULL AND stint IS NOT NULL
