-- uses: ads_hour_trend, ads_station_topn
WITH peak AS (
    SELECT printf('%02d:00–', hour) || if(hour = 23, '次日 00:00', printf('%02d:00', hour + 1))
            AS peak_window,
        sessions AS peak_sessions, total_kwh AS peak_kwh,
        sessions / (SELECT avg(sessions) FROM ads_hour_trend) AS peak_ratio,
        (SELECT count(*) FROM ads_station_topn WHERE utilization_rate >= 80) AS attention_count,
        (SELECT first(station_name ORDER BY utilization_rate DESC, rn) FROM ads_station_topn)
            AS lead_station
    FROM ads_hour_trend WHERE sessions > 0 ORDER BY sessions DESC, hour LIMIT 1
)
SELECT peak_window IS NOT NULL AS available, peak.* FROM range(1) LEFT JOIN peak ON true
