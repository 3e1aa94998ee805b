-- uses: zone_gap_fill, zone_busy_ratio, weather_alignment, feature_stats
WITH readings AS (
    SELECT *, (SELECT map(list(feature), list(mean)) FROM feature_stats) AS m,
        (SELECT map(list(feature), list(std)) FROM feature_stats) AS s
    FROM zone_gap_fill JOIN zone_busy_ratio USING (folder_id, zone, ts)
    JOIN weather_alignment USING (folder_id, ts)
)
SELECT folder_id, zone, ts, (ln(1 + greatest(volume, 0)) - m['load']) / s['load'] AS load_norm,
    busy_ratio, (e_price - m['price']) / s['price'] AS e_price_norm,
    (s_price - m['price']) / s['price'] AS s_price_norm,
    (temperature - m['temperature']) / s['temperature'] AS temperature_norm,
    (station_pressure - m['station_pressure']) / s['station_pressure'] AS station_pressure_norm,
    (sea_pressure - m['sea_pressure']) / s['sea_pressure'] AS sea_pressure_norm,
    (humidity - m['humidity']) / s['humidity'] AS humidity_norm,
    (rain - m['rain']) / s['rain'] AS rain_norm,
    (dew_point - m['dew_point']) / s['dew_point'] AS dew_point_norm,
    sin(pi() * hour(ts) / 12) AS hour_sin, cos(pi() * hour(ts) / 12) AS hour_cos,
    sin(2 * pi() * (isodow(ts) - 1) / 7) AS dow_sin,
    cos(2 * pi() * (isodow(ts) - 1) / 7) AS dow_cos, (isodow(ts) >= 6)::INT AS is_weekend,
    (ts::DATE BETWEEN '2022-09-10' AND '2022-09-12'
        OR ts::DATE BETWEEN '2022-10-01' AND '2022-10-07'
        OR ts::DATE BETWEEN '2022-12-31' AND '2023-01-02'
        OR ts::DATE BETWEEN '2023-01-21' AND '2023-01-27')::INT AS is_holiday
FROM readings
