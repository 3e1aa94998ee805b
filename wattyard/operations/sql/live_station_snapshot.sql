SELECT s.id AS station_id, if(name = '', '未命名站点', name) AS name, s.status,
    if(abs(s.latitude) <= 90 AND abs(s.longitude) <= 180, s.latitude, NULL) AS latitude,
    if(abs(s.latitude) <= 90 AND abs(s.longitude) <= 180, s.longitude, NULL) AS longitude,
    count(p.id) AS pile_count, count(*) FILTER (p.status = 'idle') AS idle,
    count(*) FILTER (p.status = 'charging') AS charging,
    count(*) FILTER (p.status = 'fault') AS fault,
    count(*) FILTER (p.status = 'offline') AS offline,
    count(*) FILTER (p.status IN ('fault', 'offline')) AS attention
FROM charging_stations s LEFT JOIN charging_piles p ON p.station_id = s.id
GROUP BY ALL
