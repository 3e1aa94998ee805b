SELECT u.id AS user_id, u.status, max(o.created_at) AS last_activity, count(o.id) AS order_count,
    count(*) FILTER (o.status = 'completed') AS completed_count,
    coalesce(sum(amount) FILTER (o.status = 'completed'), 0) AS total_spent,
    (SELECT count(*) FROM recharge_records r WHERE r.user_id = u.id) AS recharge_count
FROM app_users u LEFT JOIN charging_orders o ON o.user_id = u.id
GROUP BY u.id, u.status
