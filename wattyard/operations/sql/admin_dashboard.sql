WITH paid AS (
    SELECT amount, (created_at + INTERVAL 8 HOUR)::DATE AS day
    FROM charging_orders WHERE status = 'completed'
), revenue AS (
    SELECT coalesce(sum(amount) FILTER (day = '2026-09-16'), 0) AS today_revenue,
        coalesce(sum(amount) FILTER (day BETWEEN '2026-09-01' AND '2026-09-30'), 0)
            AS month_revenue,
        coalesce(sum(amount), 0) AS total_revenue,
        count(*) FILTER (day = '2026-09-16') AS completed_today, count(*) AS completed_total,
        round(coalesce(avg(amount), 0)::DECIMAL(28, 10), 2)::DECIMAL(18, 2) AS avg_order_amount,
        (SELECT count(*) FROM app_users) AS registered_users,
        (SELECT count(*) FROM charging_stations) AS station_count
    FROM paid
), health AS (
    SELECT count(*) FILTER (status = 'idle') AS idle_piles,
        count(*) FILTER (status = 'charging') AS charging_piles,
        count(*) FILTER (status = 'fault') AS fault_piles,
        count(*) FILTER (status = 'offline') AS offline_piles,
        count(*) FILTER (status != 'offline') AS online_piles,
        100 * online_piles / greatest(count(*), 1) AS online_rate
    FROM charging_piles
)
SELECT * FROM revenue POSITIONAL JOIN health
