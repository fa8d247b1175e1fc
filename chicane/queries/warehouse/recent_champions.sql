SELECT (row_number() OVER (ORDER BY season_year DESC, champion_driver, champion_constructor))::INT
           AS rank,
       season_year, champion_driver, champion_constructor, races, drivers
FROM mart_season_summary
QUALIFY rank <= 20
