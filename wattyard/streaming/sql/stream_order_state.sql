-- uses: judged_events
SELECT order_id, arg_max(status, turn) FILTER (verdict = 'accepted') AS state,
    max(event_time) FILTER (verdict = 'accepted') AS state_since,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'retry') AS retries,
    count(*) FILTER (verdict = 'illegal') AS illegal,
    arg_min(event_id, turn) FILTER (verdict = 'illegal') AS first_illegal_id
FROM judged_events GROUP BY order_id
