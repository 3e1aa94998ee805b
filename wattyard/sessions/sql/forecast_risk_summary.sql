-- uses: replay_eligibility, seasonal_week, station_spans
WITH curves AS (
    SELECT *, (slot % 24)::INT AS hour, avg_occupied / capacity AS busy
    FROM seasonal_week JOIN station_spans USING (station_id)
    JOIN replay_eligibility ON is_default AND slot // 24 = isodow(day) - 1
    WHERE opened <= day - 7 AND closed >= day + 1
)
SELECT station_id, sum(energy_kwh) FILTER (hour < 1) AS load_1h,
    sum(energy_kwh) FILTER (hour < 6) AS load_6h, sum(energy_kwh) AS load_24h,
    first(hour ORDER BY round(energy_kwh, 9) DESC, hour) AS load_peak_hour,
    max(energy_kwh) / greatest(avg(energy_kwh), 0.001) AS peak_ratio,
    first(capacity - avg_occupied ORDER BY round(energy_kwh, 9) DESC, hour) AS idle_at_load_peak,
    max(busy) AS busy_peak, first(hour ORDER BY round(busy, 9) DESC, hour) AS busy_peak_hour,
    floor(round(first(capacity - occupied_at_start ORDER BY hour), 9))::INT AS free_piles,
    CASE WHEN free_piles = 0 OR round(busy_peak, 9) >= 0.9 THEN '高负荷提示'
        WHEN round(busy_peak, 9) >= 0.6 THEN printf('%02d:00 高峰', busy_peak_hour)
        ELSE '正常' END AS risk
FROM curves GROUP BY station_id
