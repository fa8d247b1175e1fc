-- Each session's usable corners in track order.
SELECT session_id,
       (row_number() OVER (PARTITION BY session_id ORDER BY c.distance, place))::INT
           AS corner_order,
       concat('T', c.number, c.letter) AS corner, c.distance AS corner_distance
FROM (
    SELECT session_id, unnest(corners) AS c, generate_subscripts(corners, 1) AS place
    FROM race_sessions
)
WHERE c.number IS NOT NULL AND isfinite(c.distance)
