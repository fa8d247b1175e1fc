WITH duel AS (
    SELECT session_id, driver, lap_number, r.rank AS slot,
           sum(if(r.rank = 1, lap_time_ms, -lap_time_ms)) OVER (PARTITION BY session_id) / 1000
               AS lap_gap_s
    FROM numeric_results r JOIN fastest_laps USING (session_id, driver)
    WHERE r.rank <= 2
    QUALIFY count(*) OVER (PARTITION BY session_id) = 2
)
SELECT session_id, slot, time_ms, driver, lap_number, distance, speed, throttle, brake, gear,
       lap_gap_s
FROM duel JOIN lap_samples USING (session_id, driver, lap_number)
