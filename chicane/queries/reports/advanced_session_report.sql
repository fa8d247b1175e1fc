SELECT *
FROM (SELECT DISTINCT session_id FROM timed_laps)
LEFT JOIN (
    SELECT session_id, driver AS pace_driver, median_s AS pace_median_s
    FROM race_pace_distribution
    WHERE pace_rank = 1
) USING (session_id)
LEFT JOIN (
    SELECT DISTINCT ON (session_id) session_id, compound AS kindest_compound, deg_rate_s_per_lap
    FROM tyre_degradation
    WHERE deg_rate_s_per_lap IS NOT NULL
    ORDER BY deg_rate_s_per_lap, compound
) USING (session_id)
LEFT JOIN (
    SELECT DISTINCT ON (session_id)
           session_id, fastest_driver AS dominant_driver, count(*) AS minisectors_won
    FROM minisector_dominance
    GROUP BY 1, 2
    ORDER BY minisectors_won DESC, dominant_driver
) USING (session_id)
