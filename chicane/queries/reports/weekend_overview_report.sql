WITH outcomes AS (
    SELECT year, round, session_type, event_name,
           (SELECT list(full_name ORDER BY rank) FROM numeric_results
            WHERE session_id = s.session_id) AS names,
           (SELECT q FROM qualifying_gaps q WHERE session_id = s.session_id AND rank = 1) AS pole,
           (SELECT first(m ORDER BY gained DESC, driver) FROM positions_gained m
            WHERE session_id = s.session_id) AS mover
    FROM race_sessions s
)
SELECT year, round, r.event_name, r.names[1] AS p1_name, r.names[2] AS p2_name,
       r.names[3] AS p3_name, q.pole.full_name AS pole_name, q.pole.lap_time_s AS pole_time_s,
       sq.pole.full_name AS sprint_pole_name, s.names[1] AS sprint_winner_name,
       r.mover.driver AS biggest_mover, r.mover.gained AS places_gained
FROM (SELECT * FROM outcomes WHERE session_type = 'R' AND names IS NOT NULL) r
LEFT JOIN (SELECT * FROM outcomes WHERE session_type = 'Q') q USING (year, round)
LEFT JOIN (SELECT * FROM outcomes WHERE session_type = 'SQ') sq USING (year, round)
LEFT JOIN (SELECT * FROM outcomes WHERE session_type = 'S') s USING (year, round)
