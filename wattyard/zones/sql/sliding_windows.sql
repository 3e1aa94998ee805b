-- uses: feature_matrix, zone_gap_fill
WITH series AS (
    SELECT folder_id, zone, split, list(ts ORDER BY ts) AS times,
        list(load_norm ORDER BY ts) AS loads, list(busy_ratio ORDER BY ts) AS busy
    FROM feature_matrix JOIN zone_gap_fill USING (folder_id, zone, ts) GROUP BY ALL
)
SELECT folder_id, zone, times[t] AS origin, split, loads[t - 24:t - 1] AS past_load,
    busy[t - 24:t - 1] AS past_busy, loads[t:t + 23] AS target_load, busy[t:t + 23] AS target_busy
FROM (SELECT *, unnest(generate_series(25, len(times) - 23)) AS t FROM series)
