-- One row per entry in the inner lists of the fact feeds.
SELECT feed, prefix, file_name, fetch_id, place,
       TRY_CAST(regexp_extract(item ->> 'season', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS season,
       TRY_CAST(regexp_extract(item ->> 'round', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS round,
       unnest(entries) AS e, generate_subscripts(entries, 1) AS inner_place
FROM (
    SELECT *, CASE feed
        WHEN 'results' THEN json_extract(item, '$.Results[*]')
        WHEN 'qualifying' THEN json_extract(item, '$.QualifyingResults[*]')
        WHEN 'pit_stops' THEN json_extract(item, '$.PitStops[*]')
        WHEN 'driver_standings' THEN json_extract(item, '$.DriverStandings[*]')
        WHEN 'constructor_standings' THEN json_extract(item, '$.ConstructorStandings[*]')
    END AS entries
    FROM page_items
)
