SELECT pair_id, time_ms, distance, delta_s, lap_gap_s
FROM comparison_traces JOIN compared_laps USING (id)
WHERE pair_id IS NOT NULL
