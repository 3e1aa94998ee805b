-- Every distinct event with its verdict, found by walking through each order's events.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS turn,
        CASE status WHEN 'reserved' THEN 'none' WHEN 'charging' THEN 'reserved'
            WHEN 'cancelled' THEN 'reserved' WHEN 'awaiting_payment' THEN 'charging'
            WHEN 'completed' THEN 'awaiting_payment' END AS needs
    FROM (SELECT DISTINCT order_id, event_id, event_time, status FROM order_events)
), walk (order_id, turn, path) AS (
    SELECT DISTINCT order_id, 1::BIGINT, ['none'] FROM numbered
    UNION ALL
    SELECT order_id, turn + 1, if(needs = path[-1], list_append(path, status), path)
    FROM walk JOIN numbered USING (order_id, turn)
)
SELECT order_id, event_id, event_time, status, turn, CASE WHEN needs = path[-1] THEN 'accepted'
    WHEN list_contains(path[2:], status) THEN 'retry' ELSE 'illegal' END AS verdict
FROM numbered JOIN walk USING (order_id, turn)
