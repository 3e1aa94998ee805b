WITH rounded AS (
    SELECT id, user_id, COLUMNS('amount|balance')::TEXT::DECIMAL(18, 2) FROM recharge_records
), gaps AS (
    SELECT id, user_id, amount, balance_after - balance_before - amount AS sum_gap,
        lag(balance_after) OVER (PARTITION BY user_id ORDER BY id) - balance_before AS spent_between
    FROM rounded
)
SELECT * EXCLUDE (amount), CASE WHEN amount <= 0 THEN 'bad_amount' WHEN sum_gap != 0 THEN 'bad_sum'
    WHEN spent_between < 0 THEN 'unexplained_rise' ELSE 'ok' END AS verdict
FROM gaps
