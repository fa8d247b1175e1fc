-- Each lap's car samples, with the distance driven.
WITH stepped AS (
    SELECT session_id, driver, lap_number, lap_time_ms, session_time_ms,
           session_time_ms - lap_start_ms AS time_ms, speed,
           if(isnan(throttle), NULL, throttle) AS throttle, brake, gear,
           time_ms - lag(time_ms, 1, 0)
               OVER (PARTITION BY session_id, driver, lap_number ORDER BY time_ms) AS dt
    FROM (SELECT DISTINCT * FROM car_samples WHERE isfinite(speed) AND speed >= 0)
    JOIN timed_laps USING (session_id, driver)
    WHERE session_time_ms >= lap_start_ms AND session_time_ms < lap_start_ms + lap_time_ms
)
SELECT * EXCLUDE (dt),
       sum(speed * dt) OVER (PARTITION BY session_id, driver, lap_number ORDER BY time_ms) / 3600
           AS distance
FROM stepped
