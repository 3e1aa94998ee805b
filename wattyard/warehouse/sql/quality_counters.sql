-- uses: orders_judged, dws_sessions
SELECT count(*) AS raw_count, count(*) - count(reason) AS valid_count,
    count(reason) AS rejected_count,
    (SELECT count(platform) FROM dws_sessions) AS platform_rows,
    (SELECT count(soc) FROM dws_sessions) AS soc_rows
FROM orders_judged
