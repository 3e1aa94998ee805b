-- uses: first_events
WITH movements AS (
    SELECT user_id, created_at AS moved_at, 0 AS kind, id, amount::TEXT::DECIMAL(18, 2) AS change
    FROM recharge_records
    UNION ALL
    SELECT user_id, event_time, 1, order_id, -coalesce(amount, 0) - coalesce(occupancy_fee, 0)
    FROM first_events WHERE status = 'completed'
), balances AS (
    SELECT *, sum(change) OVER (PARTITION BY user_id ORDER BY moved_at, kind, id) AS balance
    FROM movements
)
SELECT u.id AS user_id,
    coalesce(sum(change) FILTER (kind = 0), 0)::DECIMAL(18, 2) AS credited,
    coalesce(-sum(change) FILTER (kind = 1), 0)::DECIMAL(18, 2) AS debited,
    least(min(balance), 0)::DECIMAL(18, 2) AS lowest_balance,
    min(moved_at) FILTER (balance < 0) AS first_overdrawn_at,
    wallet_balance::TEXT::DECIMAL(18, 2) - credited + debited AS wallet_gap
FROM app_users u LEFT JOIN balances b ON b.user_id = u.id
GROUP BY u.id, wallet_balance
