-- uses: sheet_lines
SELECT folder_id, sheet, ts, place, trim(cell.header, ' ') AS header,
    if(isfinite(cell.value), cell.value, NULL) AS value
FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM sheet_lines)
