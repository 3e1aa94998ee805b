-- uses: dws_sessions
SELECT u.id AS user_id, count(s.id) AS charge_count,
    coalesce(sum(kwh), 0)::DECIMAL(18, 3) AS total_kwh,
    coalesce(sum(s.total_fee), 0)::DECIMAL(18, 2) AS total_fee, coalesce(avg(kwh), 0) AS avg_kwh
FROM app_users u LEFT JOIN dws_sessions s ON s.user_id = u.id
GROUP BY u.id
