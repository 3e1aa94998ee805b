-- uses: judged_events
SELECT order_id, event_id, event_time, status FROM judged_events WHERE verdict = 'illegal'
