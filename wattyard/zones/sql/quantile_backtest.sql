-- uses: zone_observations, quantile_baseline
WITH overall AS (
    SELECT folder_id, zone, target, quantile_cont(actual, [0.05, 0.5, 0.95]) AS levels
    FROM zone_observations WHERE split = 'train' GROUP BY ALL
), errors AS (
    SELECT folder_id, zone, target, actual - coalesce(lower, levels[1]) AS low,
        actual - coalesce(point, levels[2]) AS middle, actual - coalesce(upper, levels[3]) AS high
    FROM zone_observations JOIN overall USING (folder_id, zone, target)
    LEFT JOIN quantile_baseline USING (folder_id, zone, target, weekday, hour_of_day)
    WHERE split = 'test'
)
SELECT folder_id, zone, target, count(*) AS n, avg(abs(middle)) AS mae,
    sqrt(avg(middle * middle)) AS rmse,
    avg(greatest(0.05 * low, -0.95 * low) + abs(middle) / 2 + greatest(0.95 * high, -0.05 * high))
        / 3 AS pinball,
    avg((low >= -1e-9 AND high <= 1e-9)::INT) AS coverage
FROM errors GROUP BY ALL
