WITH counted AS (
    SELECT fetch_id, count(*) AS n FROM page_items WHERE feed = prefix GROUP BY ALL
    UNION ALL
    SELECT fetch_id, count(*) FROM page_entries GROUP BY ALL
)
SELECT fetch_id, feed,
       CASE WHEN feed NOT IN (prefix, 'unknown')
           THEN TRY_CAST(split_part(prefix, '_', 1) AS BIGINT) END AS season,
       CASE WHEN NOT is_latest THEN 'superseded'
            WHEN page IS NULL THEN 'unreadable'
            ELSE 'current' END AS state,
       CASE WHEN state = 'current' AND feed <> 'unknown' THEN coalesce(n, 0) END AS item_count
FROM parsed_landings LEFT JOIN counted USING (fetch_id)
