-- uses: station_orders, live_station_snapshot
WITH marked AS (
    SELECT *, created_at BETWEEN '2026-09-15 04:00:00' AND '2026-09-16 04:00:00' AS recent,
        status IN ('completed', 'awaiting_payment') AND energy_kwh > 0 AS typical
    FROM station_orders
), loads AS (
    SELECT station_id, count(*) FILTER (recent) AS recent_orders, coalesce(
        sum(energy_kwh) FILTER (recent AND energy_kwh > 0),
        recent_orders * avg(energy_kwh) FILTER (typical),
        recent_orders * (SELECT avg(energy_kwh) FROM marked WHERE typical), 0) AS day_load
    FROM marked GROUP BY station_id
)
SELECT station_id, recent_orders, day_load / 24 AS load_1h, day_load / 4 AS load_6h,
    day_load AS load_24h, idle AS idle_piles, CASE
        WHEN pile_count > 0 AND idle = 0 THEN '容量预警'
        WHEN pile_count > 0 AND idle * 4 <= pile_count THEN '空闲桩偏少'
        WHEN recent_orders >= 3 AND recent_orders >= pile_count THEN '近期需求较高'
        ELSE '正常' END AS risk
FROM loads JOIN live_station_snapshot USING (station_id)
