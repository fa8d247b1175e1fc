SELECT session_id, driver, team, grid, position, grid - position AS gained,
       ['lost', 'level', 'gained'][2 + sign(gained)] AS movement,
       (row_number() OVER (PARTITION BY session_id ORDER BY grid, driver))::INT AS grid_order
FROM numeric_results
WHERE gained IS NOT NULL
