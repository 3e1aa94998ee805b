-- uses: station_coordinates_publish
SELECT station_id, station_name AS name, district, latitude, longitude,
    'synthetic_street_anchor' AS coordinate_method, 'historical' AS status,
    device_count AS pile_count, 0 AS idle, 0 AS charging, 0 AS fault, 0 AS offline,
    device_count AS unknown
FROM station_coordinates_publish
