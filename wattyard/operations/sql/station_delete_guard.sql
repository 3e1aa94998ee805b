-- uses: station_orders, live_station_snapshot
SELECT station_id, pile_count, count(id) AS order_count,
    count(*) FILTER (o.status IN ('reserved', 'charging', 'awaiting_payment')) AS active_orders,
    if(active_orders > 0, 'blocked_active', if(order_count > 0, 'blocked_history', 'deletable'))
        AS verdict
FROM station_orders o JOIN live_station_snapshot USING (station_id)
GROUP BY station_id, pile_count
