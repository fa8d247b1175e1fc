SELECT session_id, compound, laps, round(10 * rise / run) / 10000 AS deg_rate_s_per_lap,
       round(base_ms) / 1000 AS base_lap_s
FROM degradation_lines
