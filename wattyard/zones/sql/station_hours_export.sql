-- uses: placed_piles, live_station_snapshot
WITH used AS (
    SELECT station_id, energy_kwh, started_at,
        coalesce(ended_at, if(status = 'charging', TIMESTAMP '2026-09-16 04:00:00', NULL)) AS finish
    FROM charging_orders JOIN placed_piles USING (pile_id)
    WHERE finish > started_at
), pieces AS (
    SELECT *, epoch(least(finish, hour + INTERVAL 1 HOUR) - greatest(started_at, hour)) AS inside
    FROM (
        SELECT *, unnest(range(date_trunc('hour', started_at), finish, INTERVAL 1 HOUR)) AS hour
        FROM used)
), slots AS (
    SELECT id AS station_id, price_per_kwh, pile_count, unnest((
        SELECT generate_series(date_trunc('hour', min(started_at)), max(finish), INTERVAL 1 HOUR)
        FROM used)) AS hour
    FROM charging_stations JOIN live_station_snapshot ON station_id = id
)
SELECT station_id, hour,
    coalesce(sum(energy_kwh * inside / epoch(finish - started_at)), 0) AS volume,
    least(coalesce(sum(inside), 0) / 3600 / greatest(pile_count, 1), 1) AS occupancy,
    price_per_kwh AS e_price, 0::DOUBLE AS s_price
FROM slots LEFT JOIN pieces USING (station_id, hour)
GROUP BY station_id, hour, pile_count, price_per_kwh
