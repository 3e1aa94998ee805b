-- uses: region_rings
WITH points AS (
    SELECT *, if(bool_and(ring_no > 1 OR p.lat < 17.8) OVER (PARTITION BY feature_no, polygon),
        'offshore', 'main') AS portion
    FROM (SELECT * EXCLUDE (ring), unnest(ring) AS p FROM region_rings)
)
SELECT feature_no, portion, region_id, short_name, count(DISTINCT polygon)::INT AS polygon_count,
    min(p.lng) AS min_lng, min(p.lat) AS min_lat, max(p.lng) AS max_lng, max(p.lat) AS max_lat
FROM points GROUP BY ALL
