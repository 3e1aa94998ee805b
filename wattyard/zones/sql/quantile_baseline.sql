-- uses: zone_observations
SELECT folder_id, zone, target, weekday, hour_of_day, count(*) AS n,
    quantile_cont(actual, 0.05) AS lower, quantile_cont(actual, 0.5) AS point,
    quantile_cont(actual, 0.95) AS upper
FROM zone_observations WHERE split = 'train' GROUP BY ALL
