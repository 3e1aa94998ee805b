-- The seasonal prediction for every station and hour of the week.
-- uses: seasonal_baseline, station_spans
WITH slots AS (SELECT station_id, capacity, unnest(range(168)) AS slot FROM station_spans)
SELECT s.station_id, slot, coalesce(a.level, b.level, c.level) AS level,
    coalesce(a.energy_kwh, b.energy_kwh, c.energy_kwh, 0) AS energy_kwh,
    least(coalesce(a.avg_occupied, b.avg_occupied, c.avg_occupied, 0), capacity) AS avg_occupied,
    least(coalesce(a.occupied_at_start, b.occupied_at_start, c.occupied_at_start, 0), capacity)
        AS occupied_at_start
FROM slots s
LEFT JOIN seasonal_baseline a
    ON a.station_id = s.station_id AND a.weekday * 24 + a.hour_of_day = slot
LEFT JOIN seasonal_baseline b ON b.level = 'global' AND b.weekday * 24 + b.hour_of_day = slot
LEFT JOIN seasonal_baseline c ON c.level = 'mean'
