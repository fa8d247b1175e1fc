SELECT t.table_name, count(feed) AS row_count, NULL::BIGINT AS seasons_loaded
FROM unnest(['seasons', 'circuits', 'drivers', 'constructors', 'status', 'races']) t(table_name)
LEFT JOIN page_items ON feed = t.table_name
GROUP BY t.table_name
UNION ALL
SELECT t.table_name, count(season), count(DISTINCT season)
FROM unnest(['results', 'qualifying', 'pit_stops', 'driver_standings', 'constructor_standings'])
    t(table_name)
LEFT JOIN landed_facts f ON f.table_name = t.table_name AND season BETWEEN 2021 AND 2026
GROUP BY t.table_name
