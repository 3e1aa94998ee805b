-- The piles whose station is known.
SELECT p.id AS pile_id, station_id, code AS pile_code, type AS pile_type, power_kw,
    s.name AS station_name, coalesce(nullif(trim(city, ' '), ''), '未知区域') AS station_area,
    price_per_kwh AS fixed_price
FROM charging_piles p JOIN charging_stations s ON s.id = p.station_id
