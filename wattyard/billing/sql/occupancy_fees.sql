-- uses: first_events, pile_fee_rules
SELECT order_id, station_id,
    greatest(date_sub('minute', stopped.event_time, paid.event_time), 0) AS occupied_minutes,
    round(least(greatest(occupied_minutes - free_minutes, 0) * rate, cap), 2)::DECIMAL(18, 2)
        AS fee,
    fee - coalesce(paid.occupancy_fee, 0) AS difference
FROM first_events stopped JOIN first_events paid USING (order_id)
JOIN pile_fee_rules r ON r.pile_id = paid.pile_id
WHERE stopped.status = 'awaiting_payment' AND paid.status = 'completed'
