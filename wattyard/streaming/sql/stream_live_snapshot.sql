-- uses: placed_piles
WITH furthest AS (
    SELECT *, list_position(
        ['reserved', 'cancelled', 'charging', 'awaiting_payment', 'completed'], status) AS progress
    FROM order_events WHERE progress > 0
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY progress DESC, event_time DESC, event_id DESC) = 1
)
SELECT coalesce(station_area, '未知区域') AS station_area,
    count(*) FILTER (status = 'reserved') AS reserved,
    count(*) FILTER (status = 'charging') AS charging,
    count(*) FILTER (status = 'awaiting_payment') AS awaiting_payment,
    count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    coalesce(sum(energy_kwh) FILTER (progress >= 3), 0)::DECIMAL(18, 3) AS recorded_energy_kwh,
    sum(if(status = 'completed', coalesce(amount, 0) + coalesce(occupancy_fee, 0), 0))
        ::DECIMAL(18, 2) AS settled_revenue
FROM furthest LEFT JOIN placed_piles USING (pile_id)
GROUP BY ALL
