-- uses: pile_effective_status
SELECT id AS station_id, count(pile_id) AS pile_count,
    count(*) FILTER (device_status = 'idle') AS device_idle,
    count(*) FILTER (device_status = 'idle' AND active_order_id IS NULL) AS bookable,
    count(*) FILTER (device_status = 'offline') AS offline_count,
    100 * (pile_count - offline_count) / greatest(pile_count, 1) AS online_rate
FROM charging_stations LEFT JOIN pile_effective_status p ON p.station_id = id
WHERE status = 'active'
GROUP BY id
