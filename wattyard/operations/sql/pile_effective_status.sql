SELECT p.id AS pile_id, station_id, p.status AS device_status, o.id AS active_order_id,
    if(p.status = 'idle', coalesce(o.status, 'idle'), p.status) AS effective_status
FROM charging_piles p
LEFT JOIN charging_orders o
    ON o.pile_id = p.id AND o.status IN ('reserved', 'charging', 'awaiting_payment')
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY o.id DESC) = 1
