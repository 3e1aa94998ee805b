-- uses: sessions_judged
SELECT session_id, station_id, begun AS created, finished AS ended, kwh_total,
    epoch(finished - begun) / 3600 AS duration_hours, strftime(begun, '%a') AS weekday, capacity
FROM sessions_judged WHERE reason IS NULL
