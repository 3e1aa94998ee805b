-- uses: zone_gap_fill
WITH zones AS (
    SELECT row_number() OVER (ORDER BY zone, folder_id) - 1 AS zone_index, folder_id, zone,
        sum(volume) AS total_volume
    FROM zone_gap_fill GROUP BY folder_id, zone
), picks AS (
    SELECT DISTINCT sample_size,
        unnest(range(sample_size)) * (SELECT count(*) - 1 FROM zones) // (sample_size - 1)
            AS zone_index
    FROM (VALUES (4), (30)) sizes (sample_size)
)
SELECT * FROM picks JOIN zones USING (zone_index)
