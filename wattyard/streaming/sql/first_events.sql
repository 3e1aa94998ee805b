-- Each order's earliest event of each status.
SELECT * FROM order_events
QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY event_time, event_id) = 1
