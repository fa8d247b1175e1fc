-- The fastest laps of the two drivers of a team, where both were driven on the same compound.
WITH entrants AS (
    SELECT session_id, team, driver FROM session_results
    QUALIFY count(*) OVER (PARTITION BY session_id, team) = 2
), timed AS (
    SELECT * FROM entrants JOIN fastest_laps USING (session_id, driver)
)
SELECT session_id, year, team, a.driver AS driver_a, a.lap_number AS lap_a,
       b.driver AS driver_b, b.lap_number AS lap_b, concat_ws(' ', 'team', session_id, team) AS id
FROM timed a JOIN timed b USING (session_id, team, compound)
JOIN race_sessions USING (session_id)
WHERE a.driver < b.driver AND round >= 1
