SELECT *,
       CASE WHEN pair_id IN (SELECT pair_id FROM select_lap WHERE lap_number IS NULL)
                THEN 'no_such_lap'
            WHEN pair_id IN (SELECT pair_id FROM delta_time_trace) THEN 'no_corners'
            ELSE 'no_telemetry' END AS reason
FROM lap_pairs ANTI JOIN corner_segments USING (pair_id)
