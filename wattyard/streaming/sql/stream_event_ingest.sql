-- uses: placed_piles
SELECT DISTINCT event_id, order_id, e.status, event_time, p.station_id, type AS pile_type,
    station_area, received_at > event_time + INTERVAL 1 HOUR AS is_late
FROM order_events e
LEFT JOIN placed_piles USING (pile_id)
LEFT JOIN charging_piles p ON p.id = e.pile_id
