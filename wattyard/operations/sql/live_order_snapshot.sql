-- uses: recent_orders
SELECT count(*) FILTER (status = 'reserved') AS reserved,
    count(*) FILTER (status = 'charging') AS charging,
    count(*) FILTER (status = 'awaiting_payment') AS awaiting_payment,
    count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'cancelled') AS cancelled, count(*) AS total_orders,
    coalesce(sum(energy_kwh) FILTER (status NOT IN ('reserved', 'cancelled')), 0)
        AS recorded_energy_kwh,
    coalesce(sum(amount + occupancy_fee) FILTER (status = 'completed'), 0) AS settled_revenue,
    array(SELECT order_id FROM recent_orders ORDER BY rn) AS recent_ids,
    array(SELECT station_name FROM recent_orders ORDER BY rn) AS recent_stations
FROM charging_orders
