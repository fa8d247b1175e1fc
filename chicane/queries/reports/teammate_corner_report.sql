SELECT year, team, driver_a, driver_b,
       if(round(speed, 6) < 150, 'low_speed', 'high_speed') AS corner_type,
       count(DISTINCT t.session_id) AS sessions, count(*) AS corners,
       sum(time_lost_s) AS total_loss_s, avg(time_lost_s) AS mean_loss_s
FROM teammate_laps t
JOIN comparison_losses l USING (id)
JOIN speed_at_corners s ON s.session_id = t.session_id AND s.driver = driver_a
    AND s.lap_number = lap_a AND s.corner_order = l.corner_order
GROUP BY ALL
