-- uses: region_rings
WITH edges AS (
    SELECT * EXCLUDE (ring), unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM region_rings
), rings AS (
    SELECT id, feature_no, polygon, ring_no
    FROM charging_stations
    JOIN edges ON latitude BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
    HAVING bool_or(longitude BETWEEN least(a.lng, b.lng) AND greatest(a.lng, b.lng) AND abs(
            (longitude - a.lng) * (b.lat - a.lat) - (latitude - a.lat) * (b.lng - a.lng)) < 1e-10)
        OR count(*) FILTER ((a.lat > latitude) != (b.lat > latitude)
            AND longitude < a.lng + (latitude - a.lat) * (b.lng - a.lng) / (b.lat - a.lat)) % 2 = 1
), inside AS (
    SELECT id, list(feature_no) AS features
    FROM (SELECT id, feature_no FROM rings GROUP BY id, feature_no, polygon HAVING max(ring_no) = 1)
    GROUP BY id
), regions AS (
    SELECT DISTINCT feature_no, region_id, short_name FROM region_rings
), hints AS (
    SELECT id, min(feature_no) AS hint
    FROM charging_stations LEFT JOIN regions ON region_id = province OR short_name = trim(
        regexp_replace(province, '维吾尔自治区|壮族自治区|回族自治区|特别行政区|自治区|省|市', '', 'g'), ' ')
    GROUP BY id
)
SELECT id AS station_id, region_id, CASE WHEN list_contains(features, hint) THEN 'confirmed'
    WHEN features IS NOT NULL THEN 'geometry' WHEN hint IS NOT NULL THEN 'hint'
    ELSE 'none' END AS method
FROM hints LEFT JOIN inside USING (id)
LEFT JOIN regions
    ON feature_no = if(list_contains(features, hint), hint, coalesce(list_min(features), hint))
