-- The samples of each session's three fastest laps, each in its mini-sector.
SELECT *, least(floor(25 * distance / track_length), 24)::INT AS minisector
FROM (
    SELECT t.*, rank, max(distance) OVER (PARTITION BY session_id) AS track_length
    FROM lap_telemetry t JOIN fastest_laps USING (session_id, driver, lap_number)
    WHERE top_three
    QUALIFY track_length > 0
)
