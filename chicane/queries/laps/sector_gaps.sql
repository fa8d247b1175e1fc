WITH sectors AS (
    SELECT session_id, driver, team, unnest([1, 2, 3]) AS sector,
           unnest([sector1_ms, sector2_ms, sector3_ms]) AS ms
    FROM qualifying_gaps q
    JOIN fastest_laps USING (session_id, driver)
    JOIN timed_laps USING (session_id, driver, lap_number)
    WHERE q.rank <= 10
)
SELECT session_id, driver, sector, team, ms / 1000 AS sector_time_s,
       (ms - min(ms) OVER (PARTITION BY session_id, sector)) / 1000 AS gap_s,
       if(gap_s = 0, 'BEST', printf('+%.3f', gap_s)) AS gap_label,
       (row_number() OVER (PARTITION BY session_id, sector ORDER BY ms, driver))::INT AS sector_rank
FROM sectors
WHERE ms IS NOT NULL
