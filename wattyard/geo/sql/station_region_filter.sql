SELECT filter_name, id AS station_id, name, province, city, district
FROM (SELECT *, unnest(['text', 'city', 'unassigned']) AS filter_name FROM charging_stations)
WHERE CASE filter_name
    WHEN 'text' THEN name ILIKE '%EV hub%' OR address ILIKE '%EV hub%'
    WHEN 'city' THEN province = '铎朔省' AND city = '岚浔市'
    ELSE (contains(name, '岚浔') OR contains(address, '岚浔')) AND district = '' END
