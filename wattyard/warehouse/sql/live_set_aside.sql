-- uses: placed_piles
SELECT id, user_id, pile_id, status, CASE
    WHEN user_id NOT IN (SELECT id FROM app_users) THEN 'unknown_user'
    WHEN pile_id NOT IN (SELECT pile_id FROM placed_piles) THEN 'unknown_pile'
    WHEN least(energy_kwh, amount, occupancy_fee) < 0 THEN 'negative_value'
    WHEN ended_at < coalesce(started_at, created_at) THEN 'end_before_start' END AS reason
FROM charging_orders
WHERE reason IS NOT NULL
