-- uses: charge_costs, placed_piles
SELECT id AS order_id, p.station_id, coalesce(c.duration_seconds, 0) AS duration_seconds,
    coalesce(greatest(p.power_kw, 0) * c.duration_seconds / 3600, 0) AS energy_kwh,
    coalesce(cost, 0)::DOUBLE AS amount
FROM charging_orders o JOIN placed_piles p USING (pile_id)
LEFT JOIN charge_costs c ON c.order_id = id
WHERE o.status = 'charging'
