SELECT 'users' AS table_name, id, 'bad_id' AS rule FROM app_users WHERE id < 1
UNION ALL SELECT 'piles', id, 'bad_id' FROM charging_piles WHERE id < 1
UNION ALL SELECT 'piles', id, 'unknown_station' FROM charging_piles
    WHERE station_id NOT IN (SELECT id FROM charging_stations)
UNION ALL SELECT 'stations', id, 'bad_id' FROM charging_stations WHERE id < 1
UNION ALL SELECT 'stations', id, 'bad_name' FROM charging_stations
    WHERE length(trim(name, ' ')) NOT BETWEEN 1 AND 100
UNION ALL SELECT 'stations', id, 'bad_area' FROM charging_stations
    WHERE length(trim(city, ' ')) > 50
