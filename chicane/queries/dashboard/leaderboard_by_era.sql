SELECT era, driver_id, full_name, count(*) FILTER (is_champion) AS titles,
       count(*) FILTER (is_win) AS wins, count(*) FILTER (is_podium) AS podiums,
       sum(points) AS points,
       (row_number() OVER (PARTITION BY era ORDER BY wins DESC, driver_id))::INT AS rank
FROM fact_rows_by_era JOIN dim_driver USING (driver_id)
WHERE fact IN ('result', 'standing')
GROUP BY 1, 2, 3
