SELECT pair_id, corner_order, corner, corner_distance, time_lost_s,
       sum(time_lost_s) OVER (PARTITION BY pair_id ORDER BY corner_order) AS cumulative_s
FROM comparison_losses
WHERE pair_id IS NOT NULL
