-- Every comparison by lap number: requested pairs, each driver against the fastest lap, teammates.
SELECT pair_id, p.session_id, ref_driver, coalesce(ref_lap, r.lap_number) AS ref_lap,
       comp_driver, coalesce(comp_lap, c.lap_number) AS comp_lap, 'pair ' || pair_id AS id
FROM lap_pairs p
JOIN fastest_laps r ON r.session_id = p.session_id AND r.driver = ref_driver
JOIN fastest_laps c ON c.session_id = p.session_id AND c.driver = comp_driver
UNION ALL
SELECT NULL, session_id, r.driver, r.lap_number, c.driver, c.lap_number,
       concat_ws(' ', 'field', session_id, c.driver)
FROM fastest_laps r JOIN fastest_laps c USING (session_id)
WHERE r.rank = 1 AND c.rank > 1
UNION ALL
SELECT NULL, session_id, driver_a, lap_a, driver_b, lap_b, id FROM teammate_laps
