-- uses: sheet_cells
SELECT folder_id, sheet, ts, regexp_replace(header, '\.0$', '') AS zone, value
FROM sheet_cells
WHERE sheet IN ('volume', 'occupancy', 'e_price', 's_price') AND zone != ''
QUALIFY place = max(place) OVER (PARTITION BY folder_id, sheet, ts, zone)
