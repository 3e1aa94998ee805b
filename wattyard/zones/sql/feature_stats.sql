-- uses: zone_gap_fill, weather_alignment
WITH train AS (FROM zone_gap_fill WHERE split = 'train'), observed AS (
    SELECT 'load' AS feature, ln(1 + greatest(volume, 0)) AS value FROM train
    UNION ALL
    SELECT 'price', unnest([e_price, s_price]) FROM train
    UNION ALL
    SELECT name, value FROM (UNPIVOT weather_alignment ON COLUMNS(* EXCLUDE (folder_id, ts)))
    WHERE ts IN (SELECT ts FROM train)
    UNION ALL
    SELECT unnest(['load', 'price', 'temperature', 'station_pressure', 'sea_pressure', 'humidity',
        'rain', 'dew_point']), NULL
)
SELECT feature, count(value) AS n, if(min(value) = max(value), min(value), avg(value)) AS mean,
    stddev_pop(value) + 1e-6 AS std
FROM observed GROUP BY ALL
