SELECT session_id, minisector, first(driver ORDER BY speed DESC, driver) AS fastest_driver,
       max(speed) AS mean_speed, count(*) AS drivers
FROM (
    SELECT session_id, minisector, driver, avg(speed) AS speed FROM minisector_samples GROUP BY ALL
)
GROUP BY ALL
