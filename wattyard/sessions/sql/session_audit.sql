-- uses: sessions_judged
SELECT (SELECT count(*) FROM history_sessions) AS raw_rows,
    (SELECT count(*) FROM history_sessions) - (SELECT count(*) FROM sessions_judged)
        AS repeated_rows,
    (SELECT count(reason) FROM sessions_judged) AS rejected_rows,
    count(*) AS clean_sessions, count(DISTINCT station_id) AS stations,
    min(begun) AS date_start, max(finished) AS date_end,
    count(*) FILTER (kwh_total = 0) AS zero_energy,
    count(*) FILTER (epoch(finished - begun) > 86400) AS over_24h,
    count(*) FILTER (weekday != strftime(begun, '%a')) AS weekdays_replaced,
    coalesce(sum(kwh_total), 0) AS total_kwh
FROM sessions_judged WHERE reason IS NULL
