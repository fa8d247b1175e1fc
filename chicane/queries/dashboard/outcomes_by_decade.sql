WITH entries AS (
    SELECT (floor(season_year / 10)::BIGINT * 10)::TEXT AS own_decade,
           coalesce(status_group, '(blank)') AS own_group, is_dnf, driver_key,
           unnest(['cell', 'decade', 'group', 'total']) AS level
    FROM fct_race_results LEFT JOIN dim_status USING (status_key)
)
SELECT level, if(level IN ('cell', 'decade'), own_decade, '(all)') AS decade,
       if(level IN ('cell', 'group'), own_group, '(all)') AS status_group,
       count(*) AS race_entries, count(*) FILTER (is_dnf) AS dnfs,
       count(DISTINCT driver_key) AS drivers,
       race_entries / sum(race_entries) OVER (PARTITION BY level, decade) AS entry_share
FROM entries
GROUP BY 1, 2, 3
