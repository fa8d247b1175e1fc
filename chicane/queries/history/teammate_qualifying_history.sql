WITH times AS (
    SELECT season_year, round_number, constructor_id, driver_id,
           round(1000 * min(best_qualifying_seconds)) AS ms
    FROM timed_qualifying
    WHERE best_qualifying_seconds IS NOT NULL
    GROUP BY ALL
)
SELECT a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS duels,
       count(*) FILTER (a.ms < b.ms) AS a_faster, count(*) FILTER (b.ms < a.ms) AS b_faster,
       median(a.ms - b.ms) / 1000 AS median_gap_s,
       min(season_year) AS first_season, max(season_year) AS last_season
FROM times a JOIN times b USING (season_year, round_number, constructor_id)
WHERE a.driver_id < b.driver_id
GROUP BY ALL
