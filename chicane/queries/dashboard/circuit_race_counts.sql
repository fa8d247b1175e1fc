SELECT circuit_id, circuit_name, country, latitude, longitude,
       (SELECT count(*) FROM dim_race r WHERE r.circuit_key = c.circuit_key) AS races_held
FROM dim_circuit c
