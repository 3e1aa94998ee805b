-- uses: hourly_panel
WITH known AS (
    SELECT *, unnest(['station', 'global', 'mean']) AS level FROM hourly_panel
    WHERE evaluable AND hour < '2025-08-01' AND label_available_at <= '2025-08-01'
)
SELECT level, if(level = 'station', station_id, NULL) AS station_id,
    if(level = 'mean', NULL, isodow(hour) - 1)::INT AS weekday,
    if(level = 'mean', NULL, hour(hour))::INT AS hour_of_day, count(*) AS n,
    avg(energy_kwh) AS energy_kwh, avg(avg_occupied) AS avg_occupied,
    avg(occupied_at_start) AS occupied_at_start
FROM known GROUP BY ALL
