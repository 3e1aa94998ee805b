-- uses: dwd_charge_detail
WITH stored AS (
    SELECT id, user_id, pile_id, status, energy_kwh::TEXT::DECIMAL(18, 3) AS kwh,
        COLUMNS(['amount', 'occupancy_fee'])::TEXT::DECIMAL(18, 2)
    FROM charging_orders
)
SELECT coalesce(w.id, d.id) AS id,
    if(w.id IS NULL, 'only_database', if(d.id IS NULL, 'only_warehouse', 'differs')) AS finding,
    nullif(concat_ws(',',
        if(w.user_id != d.user_id, 'user_id', NULL), if(w.pile_id != d.pile_id, 'pile_id', NULL),
        if(w.status != d.status, 'status', NULL), if(w.kwh != d.kwh, 'kwh', NULL),
        if(w.amount != d.amount, 'amount', NULL),
        if(w.occupancy_fee != d.occupancy_fee, 'occupancy_fee', NULL)), '') AS differing,
    (coalesce(w.amount, 0) - coalesce(d.amount, 0))::DECIMAL(18, 2) AS amount_gap
FROM dwd_charge_detail w FULL JOIN stored d ON w.id = d.id
WHERE finding != 'differs' OR differing IS NOT NULL
