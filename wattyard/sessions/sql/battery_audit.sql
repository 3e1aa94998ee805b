-- uses: sessions_clean
WITH judged AS (
    SELECT r.session_id, CASE WHEN c.session_id IS NULL THEN 'orphan'
        WHEN record_time IS NULL THEN 'untimed'
        WHEN soc BETWEEN 0 AND 100 THEN 'usable' ELSE 'bad' END AS verdict
    FROM (SELECT DISTINCT * FROM battery_readings) r
    LEFT JOIN sessions_clean c ON c.session_id = r.session_id
)
SELECT (SELECT count(*) FROM battery_readings) AS raw_rows,
    (SELECT count(DISTINCT record_time) FROM battery_readings) AS record_times,
    (SELECT count(*) FROM battery_readings) - count(*) AS repeated_rows,
    count(*) FILTER (verdict = 'orphan') AS orphan_rows,
    count(*) FILTER (verdict = 'untimed') AS untimed_rows,
    count(*) FILTER (verdict = 'bad') AS bad_soc_rows,
    count(*) FILTER (verdict = 'usable') AS usable_rows,
    count(DISTINCT session_id) FILTER (verdict = 'usable') AS covered_sessions,
    (SELECT count(*) FROM sessions_clean) - covered_sessions AS uncovered_sessions
FROM judged
