SELECT 'orders' AS dataset, id,
    [id::TEXT, user_id::TEXT, pile_id::TEXT, status, coalesce(started_at::TEXT, ''),
        coalesce(ended_at::TEXT, ''), created_at::TEXT] AS texts,
    [energy_kwh, amount, occupancy_fee] AS numbers
FROM charging_orders
UNION ALL
SELECT 'stations', id, [id::TEXT, name, address, province, city, district, created_at::TEXT], []
FROM charging_stations
UNION ALL
SELECT 'piles', id, [id::TEXT, station_id::TEXT, type, status], [power_kw] FROM charging_piles
UNION ALL
SELECT 'users', id, [id::TEXT, created_at::TEXT], [] FROM app_users
