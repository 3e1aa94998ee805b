-- uses: sheet_lines, sheet_cells, zone_gap_fill
WITH readings AS (
    SELECT folder_id, ts,
        arg_max_null(value, place) FILTER (header = 'T') AS temperature,
        arg_max_null(value, place) FILTER (header = 'P0') AS station_pressure,
        arg_max_null(value, place) FILTER (header = 'P') AS sea_pressure,
        arg_max_null(value, place) FILTER (header = 'U') AS humidity,
        arg_max_null(value, place) FILTER (header = 'nRAIN') AS rain,
        arg_max_null(value, place) FILTER (header = 'Td') AS dew_point
    FROM sheet_lines LEFT JOIN sheet_cells USING (folder_id, sheet, ts)
    WHERE sheet = 'weather' GROUP BY ALL
), latest AS (
    FROM (SELECT DISTINCT folder_id, ts FROM zone_gap_fill)
    ASOF LEFT JOIN readings USING (folder_id, ts)
)
SELECT folder_id, ts, coalesce(last_value(COLUMNS(* EXCLUDE (folder_id, ts)) IGNORE NULLS)
    OVER (PARTITION BY folder_id ORDER BY ts DESC), 0)
FROM latest
