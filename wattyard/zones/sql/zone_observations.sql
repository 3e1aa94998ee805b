-- uses: zone_gap_fill, zone_busy_ratio
SELECT folder_id, zone, split, (isodow(ts) - 1)::INT AS weekday, hour(ts)::INT AS hour_of_day,
    unnest(['load', 'busy']) AS target, unnest([greatest(volume, 0), busy_ratio]) AS actual
FROM zone_gap_fill JOIN zone_busy_ratio USING (folder_id, zone, ts)
