-- uses: hourly_panel, origin_features, station_spans
SELECT f.station_id, origin, (hour(hour) + 1)::INT AS horizon, split, hour AS target_time, capacity,
    arrivals_168h, kwh_168h, energy_kwh, avg_occupied, occupied_at_start
FROM origin_features f JOIN station_spans USING (station_id)
JOIN hourly_panel p ON p.station_id = f.station_id AND date_trunc('day', hour) = origin
JOIN (VALUES ('train', 3, 8), ('validation', 8, 9), ('test', 9, 10))
    splits (split, first_month, end_month)
    ON month(origin) >= first_month AND month(origin) < end_month
WHERE evaluable AND label_available_at <= make_date(2025, end_month, 1)
QUALIFY count(*) OVER (PARTITION BY f.station_id, origin) = 24
