-- Every distinct historical session with its shifted times and the reason to reject it, if any.
WITH usable AS (
    SELECT station_id, min(device_count) AS capacity
    FROM (SELECT DISTINCT * FROM history_stations)
    GROUP BY station_id HAVING count(*) = 1 AND capacity > 0
), shifted AS (
    SELECT text, try_cast('202' || text[4:] AS TIMESTAMP) AS time
    FROM (SELECT DISTINCT unnest([created, ended]) AS text FROM history_sessions)
    WHERE regexp_full_match(text, '(001|201|202)[45]-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT s.*, a.time AS begun, b.time AS finished, capacity, CASE
    WHEN session_id IS NULL OR s.station_id IS NULL OR created IS NULL OR ended IS NULL
        OR kwh_total IS NULL OR weekday IS NULL OR charge_time_hrs IS NULL THEN 'missing_field'
    WHEN NOT isfinite(kwh_total) OR NOT isfinite(charge_time_hrs) THEN 'bad_number'
    WHEN begun IS NULL OR finished IS NULL THEN 'bad_time'
    WHEN finished <= begun THEN 'end_not_after_start'
    WHEN abs(epoch(finished - begun) - charge_time_hrs * 3600) > 60.00000001
        THEN 'duration_mismatch'
    WHEN kwh_total < 0 THEN 'negative_energy'
    WHEN capacity IS NULL THEN 'no_usable_station'
    WHEN count(*) OVER (PARTITION BY session_id) > 1 THEN 'disputed_id' END AS reason
FROM (SELECT DISTINCT * FROM history_sessions) s
LEFT JOIN shifted a ON a.text = created
LEFT JOIN shifted b ON b.text = ended
LEFT JOIN usable USING (station_id)
