-- uses: extract_times
WITH shown AS (
    SELECT text,
        strftime(clock + to_minutes(480 - coalesce(minutes, 0)), '%Y-%m-%d %H:%M:%S') AS reading
    FROM extract_times
)
SELECT id, coalesce(c.reading, '—') AS created_local, coalesce(s.reading, '—') AS started_local,
    coalesce(e.reading, '—') AS ended_local
FROM order_extract
LEFT JOIN shown c ON c.text = trim(created_at, ' ')
LEFT JOIN shown s ON s.text = trim(started_at, ' ')
LEFT JOIN shown e ON e.text = trim(ended_at, ' ')
