-- uses: forecast_samples, seasonal_predictions
SELECT station_id, s.split, horizon,
    unnest(['energy_kwh', 'avg_occupied', 'occupied_at_start']) AS target,
    unnest([s.energy_kwh, s.avg_occupied, s.occupied_at_start]) AS actual,
    unnest([p.energy_kwh, p.avg_occupied, p.occupied_at_start]) AS predicted
FROM forecast_samples s JOIN seasonal_predictions p USING (station_id, origin, horizon)
