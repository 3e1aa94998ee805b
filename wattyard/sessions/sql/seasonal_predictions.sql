-- uses: forecast_samples, seasonal_week
SELECT s.station_id, origin, horizon, split, w.* EXCLUDE (station_id, slot)
FROM forecast_samples s
JOIN seasonal_week w
    ON w.station_id = s.station_id AND slot = (isodow(target_time) - 1) * 24 + hour(target_time)
WHERE split != 'train'
