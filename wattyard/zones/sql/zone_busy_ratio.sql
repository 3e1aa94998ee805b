-- uses: zone_gap_fill
WITH units AS (
    SELECT folder_id, zone, max(occupancy) AS most,
        bool_and(abs(occupancy - round(occupancy)) <= 1e-8 + 1e-5 * abs(round(occupancy))) AS whole,
        (SELECT coalesce(sum(device_count), 0) FROM history_stations
            WHERE regexp_replace(trim(location_id, ' '), '\.0$', '') = zone)::BIGINT AS total_piles
    FROM zone_gap_fill GROUP BY folder_id, zone
)
SELECT folder_id, zone, ts, total_piles,
    CASE WHEN most <= 1.000001 THEN 'ratio'
        WHEN total_piles > 0 AND whole AND most <= total_piles + 1e-6 THEN 'count'
        ELSE 'percent' END AS unit,
    greatest(0, least(1, occupancy
        / CASE unit WHEN 'ratio' THEN 1 WHEN 'count' THEN total_piles ELSE 100 END)) AS busy_ratio
FROM zone_gap_fill JOIN units USING (folder_id, zone)
