SELECT session_id, corner_order, corner, count(*) AS drivers, avg(time_lost_s) AS mean_loss_s,
       median(time_lost_s) AS median_loss_s, max(time_lost_s) AS max_loss_s,
       first(comp_driver ORDER BY round(time_lost_s, 6) DESC, comp_driver) AS worst_driver
FROM comparison_losses
WHERE id LIKE 'field %'
GROUP BY ALL
