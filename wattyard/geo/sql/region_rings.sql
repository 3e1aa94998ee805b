-- The usable rings of the named features; ring 1 of a polygon is its outline.
WITH parts AS (
    SELECT feature_no, coalesce(adcode, name) AS region_id,
        trim(regexp_replace(name, '维吾尔自治区|壮族自治区|回族自治区|特别行政区|自治区|省|市', '', 'g'), ' ')
            AS short_name,
        generate_subscripts(polygons, 1) AS polygon, unnest(polygons) AS rings
    FROM province_shapes WHERE name != ''
), listed AS (
    SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS points
    FROM parts
)
SELECT * EXCLUDE (points),
    list_filter(points, lambda p: isfinite(p.lng) AND isfinite(p.lat)) AS ring
FROM listed
QUALIFY bool_or(ring_no = 1 AND len(ring) > 0) OVER (PARTITION BY feature_no, polygon)
