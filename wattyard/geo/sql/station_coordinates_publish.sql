WITH undisputed AS (
    FROM (SELECT DISTINCT * FROM history_stations)
    QUALIFY count(*) OVER (PARTITION BY station_id) = 1
), hashed AS (
    SELECT *, sha256(station_id || '|' || trim(station_name, ' ')) AS digest,
        2 * pi() * ('0x' || digest[1:8])::BIGINT / 2 ** 32 AS angle,
        0.0015 + 0.0055 * (('0x' || digest[9:16])::BIGINT / 2 ** 32) AS radius
    FROM undisputed
    WHERE digest IS NOT NULL AND address IS NOT NULL AND device_count >= 0
        AND abs(anchor_latitude) <= 89 AND abs(anchor_longitude) <= 180
)
SELECT station_id, trim(station_name, ' ') AS station_name,
    coalesce(nullif(regexp_extract(trim(address, ' '), '(?s)^铎朔省岚浔市(.+?区)', 1), ''), '未知区域')
        AS district,
    device_count, (anchor_latitude + radius * sin(angle))::DECIMAL(10, 6) AS latitude,
    (anchor_longitude + radius * cos(angle) / cos(radians(anchor_latitude)))::DECIMAL(10, 6)
        AS longitude
FROM hashed
