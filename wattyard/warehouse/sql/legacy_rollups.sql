WITH kept AS (
    SELECT o.*, s.name, p.type,
        ['night', 'morning', 'afternoon', 'evening'][hour(o.created_at) // 6 + 1] AS part,
        unnest(['daily', 'station', 'pile_type', 'status', 'station_daily', 'type_time']) AS report
    FROM charging_orders o
    LEFT JOIN charging_piles p ON p.id = o.pile_id
    LEFT JOIN charging_stations s ON s.id = p.station_id
    WHERE least(energy_kwh, amount, occupancy_fee) >= 0 AND (ended_at < started_at) IS NOT TRUE
)
SELECT report, if(report LIKE '%daily', created_at::DATE, NULL) AS day,
    if(report LIKE 'station%', name, NULL) AS station_name,
    if(report LIKE '%type%', type, NULL) AS pile_type,
    if(report = 'status', status, NULL) AS status,
    if(report = 'type_time', part, NULL) AS time_period,
    count(*) AS order_count, sum(energy_kwh) AS total_energy, sum(amount) AS total_revenue
FROM kept GROUP BY ALL
