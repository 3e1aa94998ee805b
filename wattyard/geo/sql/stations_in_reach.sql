-- For each station all others within reach, nearest first. Two degrees of latitude exceed 150 km.
WITH points AS (
    SELECT id, latitude AS y, longitude AS x FROM charging_stations
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), distances AS (
    SELECT a.id AS station_id, b.id AS neighbour_id,
        2 * 6371 * asin(sqrt(least(1, sin(radians(b.y - a.y) / 2) ** 2
            + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ** 2))) AS km
    FROM points a JOIN points b ON b.y BETWEEN a.y - 2 AND a.y + 2
)
SELECT station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY round(km, 6), neighbour_id)::INT AS rn,
    neighbour_id, km
FROM distances WHERE km > 0.001 AND km <= 150
