-- One row per item in the list of each current, readable page.
WITH lists AS (
    SELECT *, CASE
        WHEN feed = 'seasons' THEN json_extract(page, '$.SeasonTable.Seasons[*]')
        WHEN feed = 'circuits' THEN json_extract(page, '$.CircuitTable.Circuits[*]')
        WHEN feed = 'drivers' THEN json_extract(page, '$.DriverTable.Drivers[*]')
        WHEN feed = 'constructors' THEN json_extract(page, '$.ConstructorTable.Constructors[*]')
        WHEN feed = 'status' THEN json_extract(page, '$.StatusTable.Status[*]')
        WHEN feed LIKE '%standings' THEN json_extract(page, '$.StandingsTable.StandingsLists[*]')
        ELSE json_extract(page, '$.RaceTable.Races[*]')
    END AS items
    FROM parsed_landings
    WHERE is_latest AND page IS NOT NULL AND feed <> 'unknown'
)
SELECT feed, prefix, file_name, fetched_at, fetch_id,
       unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS place
FROM lists
