SELECT id AS order_id, user_id, pile_id, created_at + INTERVAL 15 MINUTE AS expires_at,
    if(expires_at < '2026-09-16 04:00:00', 'cancelled', 'reserved') AS status
FROM charging_orders o WHERE o.status = 'reserved'
