-- uses: pile_fee_rules
WITH RECURSIVE claims AS (
    SELECT o.id AS order_id, user_id,
        greatest(date_sub('minute', ended_at, TIMESTAMP '2026-09-16 04:00:00'), 0) AS minutes,
        round(least(greatest(minutes - free_minutes, 0) * rate, cap), 2)::DECIMAL(18, 2) AS fee,
        amount::TEXT::DECIMAL(18, 2) + fee AS due,
        row_number() OVER (PARTITION BY user_id ORDER BY o.id) AS turn
    FROM charging_orders o JOIN pile_fee_rules USING (pile_id)
    WHERE status = 'awaiting_payment'
), wallets (user_id, turn, balance) AS (
    SELECT id, 1::BIGINT, wallet_balance::TEXT::DECIMAL(18, 2) FROM app_users
    UNION ALL
    SELECT user_id, turn + 1, if(due <= balance, balance - due, balance)
    FROM wallets JOIN claims USING (user_id, turn)
)
SELECT order_id, user_id, minutes AS occupied_minutes, fee AS occupancy_fee, due,
    due <= balance AS settled, if(due <= balance, balance - due, balance) AS balance_after
FROM claims JOIN wallets USING (user_id, turn)
