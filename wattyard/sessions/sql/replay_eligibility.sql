-- uses: station_spans
SELECT midnight::DATE AS day, count(station_id) AS eligible_stations,
    coalesce(sum(capacity), 0)::BIGINT AS eligible_piles,
    row_number() OVER (ORDER BY count(station_id) DESC, midnight DESC) = 1 AS is_default
FROM range(DATE '2025-09-01', DATE '2025-10-01', INTERVAL 1 DAY) days (midnight)
LEFT JOIN station_spans
    ON opened <= midnight - INTERVAL 7 DAY AND closed >= midnight + INTERVAL 1 DAY
GROUP BY midnight
