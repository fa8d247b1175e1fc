SELECT season_year, constructor_id, count(*) FILTER (finish_position = 1) AS wins,
       wins / nullif(sum(wins) OVER (PARTITION BY season_year), 0) AS win_share
FROM dedupe_results
GROUP BY 1, 2
