SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY o.created_at DESC, o.id DESC)::INT AS rn,
    o.id AS order_id, o.status, o.created_at, amount, code AS pile_code, name AS station_name
FROM charging_orders o
LEFT JOIN charging_piles p ON p.id = o.pile_id
LEFT JOIN charging_stations s ON s.id = p.station_id
QUALIFY rn <= 50
