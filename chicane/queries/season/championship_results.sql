-- The race results that count for a championship, with missing points as 0.
SELECT * REPLACE (coalesce(points, 0) AS points) FROM season_dataset_build WHERE session_type = 'R'
