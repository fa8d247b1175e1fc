SELECT pair_id, corner_order, corner, corner_distance, start_distance, end_distance
FROM comparison_segments
WHERE pair_id IS NOT NULL
