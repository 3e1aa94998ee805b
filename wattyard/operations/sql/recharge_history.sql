SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY id DESC)::INT AS rn,
    id, amount, balance_before, balance_after, created_at
FROM recharge_records
QUALIFY rn <= 50
