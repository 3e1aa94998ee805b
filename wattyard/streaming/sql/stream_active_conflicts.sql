-- uses: first_events
WITH lives AS (
    SELECT order_id, r.user_id, r.pile_id, r.event_time AS reserved_at, coalesce(
        min(e.event_time) FILTER (e.status IN ('completed', 'cancelled')),
        if(bool_or(e.status IN ('charging', 'awaiting_payment')), TIMESTAMP 'infinity',
            r.event_time + INTERVAL 15 MINUTE)) AS released_at
    FROM first_events r JOIN order_events e USING (order_id)
    WHERE r.status = 'reserved'
    GROUP BY order_id, r.user_id, r.pile_id, r.event_time
), holds AS (
    SELECT *, unnest(['pile', 'user']) AS scope, unnest([pile_id, user_id]) AS holder_id FROM lives
)
SELECT scope, own.order_id, holder_id, own.reserved_at, count(*) AS rivals
FROM holds own JOIN holds rival USING (scope, holder_id)
WHERE (rival.reserved_at, rival.order_id) < (own.reserved_at, own.order_id)
    AND rival.released_at > own.reserved_at
GROUP BY ALL
