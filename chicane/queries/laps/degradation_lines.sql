-- The least-squares line per session and compound, as fractions of whole milliseconds.
SELECT session_id, compound, count(*) AS laps, min(tyre_life) AS newest, max(tyre_life) AS oldest,
       laps * sum(tyre_life * lap_time_ms) - sum(tyre_life) * sum(lap_time_ms) AS rise,
       nullif(laps * sum(tyre_life * tyre_life) - sum(tyre_life) * sum(tyre_life), 0) AS run,
       (sum(lap_time_ms) * run - rise * sum(tyre_life)) / (laps * run) AS base_ms
FROM tyre_laps
GROUP BY 1, 2
HAVING laps >= 8
