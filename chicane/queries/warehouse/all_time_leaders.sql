WITH candidates AS (
    SELECT unnest(['driver_wins', 'driver_titles']) AS board, driver_id AS entity_id,
           full_name AS name, nationality, championships, wins, podiums, poles,
           race_entries AS entries, career_points, first_season, last_season
    FROM mart_driver_career
    UNION ALL
    SELECT 'constructor_wins', constructor_id, constructor_name, nationality, championships, wins,
           podium_finishes, poles, races_entered, career_points, first_season, last_season
    FROM mart_constructor_career
)
SELECT board,
       (row_number() OVER (
           PARTITION BY board
           ORDER BY if(board = 'driver_titles', championships, 0) DESC, wins DESC, entity_id
       ))::INT AS rank,
       * EXCLUDE (board)
FROM candidates
WHERE board <> 'driver_titles' OR championships > 0
QUALIFY rank <= 15
