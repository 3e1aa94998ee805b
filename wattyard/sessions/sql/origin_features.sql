-- uses: sessions_clean, station_spans
WITH origins AS (
    SELECT *, unnest(range(DATE '2025-03-01', DATE '2025-10-01', INTERVAL 1 DAY)) AS origin
    FROM station_spans
), seen AS (
    SELECT station_id, origin, opened, kwh_total, epoch(origin - created) / 3600 AS since_start,
        epoch(origin - ended) / 3600 AS since_end
    FROM origins JOIN sessions_clean USING (station_id)
    WHERE origin >= opened + INTERVAL 7 DAY AND created <= origin
)
SELECT station_id, origin,
    count(*) FILTER (since_start < 1) AS arrivals_1h,
    count(*) FILTER (since_start < 6) AS arrivals_6h,
    count(*) FILTER (since_start < 24) AS arrivals_24h,
    count(*) FILTER (since_start < 168) AS arrivals_168h,
    sum(if(since_end >= 0 AND since_end < 1, kwh_total, 0)) AS kwh_1h,
    sum(if(since_end >= 0 AND since_end < 6, kwh_total, 0)) AS kwh_6h,
    sum(if(since_end >= 0 AND since_end < 24, kwh_total, 0)) AS kwh_24h,
    sum(if(since_end >= 0 AND since_end < 168, kwh_total, 0)) AS kwh_168h,
    count(*) FILTER (since_end < 0) AS active_count,
    sum(if(since_end < 0, since_start, 0)) AS active_hours,
    epoch(origin - opened) / 86400 AS age_days
FROM seen GROUP BY ALL
