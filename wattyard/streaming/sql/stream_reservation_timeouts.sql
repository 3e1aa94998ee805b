-- uses: first_events
SELECT order_id, r.user_id, r.pile_id, r.event_time AS reserved_at,
    r.event_time + INTERVAL 15 MINUTE AS expired_at,
    bool_or(e.status = 'charging' AND e.event_time > r.event_time + INTERVAL 15 MINUTE)
        AS started_afterwards
FROM first_events r JOIN order_events e USING (order_id)
WHERE r.status = 'reserved' AND expired_at < (SELECT max(event_time) FROM order_events)
GROUP BY order_id, r.user_id, r.pile_id, r.event_time
HAVING NOT bool_or(e.status IN ('charging', 'cancelled')
    AND e.event_time BETWEEN r.event_time AND r.event_time + INTERVAL 15 MINUTE)
