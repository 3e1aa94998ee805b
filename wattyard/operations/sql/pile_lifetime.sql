SELECT p.id AS pile_id, count(o.id) AS charge_count,
    coalesce(sum(greatest(date_sub('minute', started_at, ended_at), 1)) FILTER (o.id IS NOT NULL),
        0)::BIGINT AS total_charge_minutes
FROM charging_piles p
LEFT JOIN charging_orders o ON o.pile_id = p.id AND o.status IN ('awaiting_payment', 'completed')
GROUP BY p.id
