-- uses: dashboard_records
SELECT table_name, line_no,
    array_to_string(list_transform(fields, lambda field: CASE
        WHEN regexp_matches(field, '[|"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
        ELSE coalesce(field, '') END), '|') AS line,
    count(*) OVER (PARTITION BY table_name) AS manifest_rows
FROM dashboard_records
