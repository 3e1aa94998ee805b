SELECT day::DATE AS day, coalesce(sum(amount), 0) AS revenue
FROM generate_series(DATE '2026-08-18', DATE '2026-09-16', INTERVAL 1 DAY) days (day)
LEFT JOIN charging_orders ON status = 'completed' AND (created_at + INTERVAL 8 HOUR)::DATE = day
GROUP BY ALL
