-- uses: first_events
SELECT date_trunc('hour', started.event_time + INTERVAL 8 HOUR) AS hour_start,
    coalesce(type, 'unknown') AS pile_type, count(*) AS sessions,
    coalesce(sum(stopped.energy_kwh), 0)::DECIMAL(18, 3) AS total_kwh
FROM first_events started
LEFT JOIN first_events stopped
    ON stopped.order_id = started.order_id AND stopped.status = 'awaiting_payment'
LEFT JOIN charging_piles ON id = started.pile_id
WHERE started.status = 'charging'
GROUP BY ALL
