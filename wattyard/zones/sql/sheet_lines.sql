-- The line that counts for each sheet and readable time.
SELECT folder_id, sheet, try_cast(time_text AS TIMESTAMP) AS ts, cells
FROM zone_sheets
WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
    AND year(ts) > 0
QUALIFY line_no = max(line_no) OVER (PARTITION BY folder_id, sheet, ts)
