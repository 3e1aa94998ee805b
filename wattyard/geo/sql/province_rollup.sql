-- uses: locate_province, live_station_snapshot, station_orders
WITH used AS (
    SELECT station_id, count(*) AS n, sum(energy_kwh) AS kwh,
        sum(amount + occupancy_fee) FILTER (status = 'completed') AS paid
    FROM station_orders WHERE status IN ('charging', 'awaiting_payment', 'completed') GROUP BY ALL
)
SELECT region_id, count(*) AS stations,
    count(*) FILTER (latitude IS NULL OR region_id IS NULL) AS unlocated,
    count(*) FILTER (attention > 0) AS attention_stations, sum(pile_count)::BIGINT AS piles,
    coalesce(sum(n), 0)::BIGINT AS sessions, coalesce(sum(kwh), 0) AS energy_kwh,
    coalesce(sum(paid), 0) AS revenue
FROM locate_province JOIN live_station_snapshot USING (station_id) LEFT JOIN used USING (station_id)
GROUP BY region_id
