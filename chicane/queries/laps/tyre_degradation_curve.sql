SELECT session_id, compound, point, newest + point * (oldest - newest) / 49 AS tyre_age,
       (base_ms + rise / run * tyre_age) / 1000 AS fitted_lap_s
FROM (SELECT *, unnest(range(50))::INT AS point FROM degradation_lines WHERE run IS NOT NULL)
