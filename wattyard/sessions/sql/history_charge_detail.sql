-- uses: sessions_judged
WITH bills AS (
    SELECT * FROM history_bills QUALIFY bill_id = max(bill_id) OVER (PARTITION BY session_id)
), levels AS (
    SELECT session_id, first(soc ORDER BY record_time, soc) AS soc FROM battery_readings
    WHERE record_time IS NOT NULL AND soc BETWEEN 0 AND 100 GROUP BY session_id
)
SELECT session_id, station_id,
    coalesce(nullif(trim(s.station_name, ' '), ''), '未命名站点') AS station_name,
    coalesce(nullif(trim(s.station_type, ' '), ''), '其他') AS station_type,
    coalesce(nullif(regexp_replace(trim(location_id, ' '), '\.0\z', ''), ''), '未知区域')
        AS station_area,
    user_id,
    CASE coalesce(lower(trim(bills.platform, ' ')), '') WHEN '' THEN NULL WHEN 'ios' THEN 'iOS'
        WHEN 'android' THEN 'Android' WHEN 'web' THEN 'Web' ELSE '其他' END AS platform,
    begun AS charge_time, hour(begun)::INT AS hour, (weekday IN ('Sat', 'Sun'))::INT AS is_weekend,
    try_cast(kwh_total::TEXT AS DECIMAL(18, 3)) AS kwh,
    if(charging_fees >= 0, try_cast(charging_fees::TEXT AS DECIMAL(18, 2)), NULL) AS total_fee,
    soc
FROM sessions_judged
JOIN (SELECT DISTINCT * FROM history_stations) s USING (station_id)
LEFT JOIN bills USING (session_id)
LEFT JOIN levels USING (session_id)
WHERE reason IS NULL
