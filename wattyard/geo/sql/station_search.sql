-- uses: pile_effective_status
WITH bookable AS (
    SELECT p.station_id, type FROM charging_piles p JOIN pile_effective_status ON pile_id = id
    WHERE status = 'idle' AND active_order_id IS NULL
), candidates AS (
    SELECT *, unnest(['any', 'free_nearby', 'fast_budget']) AS search,
        2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - 31.5) / 2) ** 2 + cos(radians(31.5))
            * cos(radians(latitude)) * sin(radians(longitude - 113.5) / 2) ** 2))) AS distance_km
    FROM charging_stations
    WHERE status = 'active' AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND (contains(name, '岚浔') OR contains(address, '岚浔'))
)
SELECT search, id AS station_id,
    row_number() OVER (PARTITION BY search ORDER BY round(distance_km, 6), id) AS rn,
    distance_km, price_per_kwh
FROM candidates
WHERE CASE search
    WHEN 'free_nearby' THEN distance_km <= 10 AND id IN (SELECT station_id FROM bookable)
    WHEN 'fast_budget' THEN distance_km BETWEEN 1 AND 50 AND price_per_kwh BETWEEN 1.0 AND 1.5
        AND id IN (SELECT station_id FROM bookable WHERE type = 'fast')
    ELSE true END
