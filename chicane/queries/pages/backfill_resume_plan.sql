WITH landed AS (
    SELECT prefix, coalesce(page ->> 'series', '') AS series,
           TRY_CAST(regexp_extract(page ->> 'offset', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
               AS page_offset,
           TRY_CAST(regexp_extract(page ->> 'total', '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS total
    FROM parsed_landings
    WHERE is_latest AND page IS NOT NULL
), expected AS (
    SELECT prefix, series, unnest(range(0, total, 100)) AS page_offset, total
    FROM (SELECT prefix, series, max(total) AS total FROM landed GROUP BY ALL)
)
SELECT *, least(100, total - page_offset) AS missing_items
FROM expected ANTI JOIN landed USING (prefix, series, page_offset)
