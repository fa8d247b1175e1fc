-- Quick laps on a known compound of known age.
SELECT *, lap_time_ms / 1000 AS seconds
FROM timed_laps
WHERE session_quick AND tyre_life IS NOT NULL
  AND compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
