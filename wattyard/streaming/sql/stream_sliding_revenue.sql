-- uses: first_events
WITH windows AS (
    SELECT station_id, amount,
        (event_time + INTERVAL 8 HOUR)::DATE - unnest(range(7))::INT AS window_start
    FROM first_events e JOIN charging_piles ON id = pile_id WHERE e.status = 'completed'
)
SELECT station_id, window_start, count(*) AS orders,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
FROM windows GROUP BY ALL
