-- uses: zone_cells
WITH grid AS (
    SELECT ts, (row_number() OVER (ORDER BY ts) - 1)::INT AS position, count(*) OVER () AS size
    FROM (SELECT DISTINCT ts FROM zone_cells WHERE sheet = 'volume')
), slots AS (
    SELECT folder_id, zone, unnest((SELECT list(grid) FROM grid), recursive := true)
    FROM (SELECT DISTINCT folder_id, zone FROM zone_cells WHERE sheet = 'volume')
), filled AS (
    SELECT * REPLACE (if(sheet = 'volume', coalesce(value, 0), coalesce(
        last_value(value IGNORE NULLS) OVER (series ORDER BY ts),
        last_value(value IGNORE NULLS) OVER (series ORDER BY ts DESC), 0)) AS value)
    FROM (SELECT *, unnest(['volume', 'occupancy', 'e_price', 's_price']) AS sheet FROM slots)
    LEFT JOIN zone_cells USING (folder_id, zone, sheet, ts)
    WINDOW series AS (PARTITION BY folder_id, zone, sheet)
)
SELECT folder_id, zone, ts, position,
    CASE WHEN position < size * 7 // 10 THEN 'train'
        WHEN position < size * 7 // 10 + size // 10 THEN 'validation' ELSE 'test' END AS split,
    max(value) FILTER (sheet = 'volume') AS volume,
    max(value) FILTER (sheet = 'occupancy') AS occupancy,
    max(value) FILTER (sheet = 'e_price') AS e_price,
    max(value) FILTER (sheet = 's_price') AS s_price
FROM filled GROUP BY ALL
