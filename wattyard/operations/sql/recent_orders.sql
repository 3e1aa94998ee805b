-- uses: placed_piles
SELECT row_number() OVER (ORDER BY id DESC)::INT AS rn, id AS order_id, status, station_name,
    pile_code, created_at, started_at, ended_at, energy_kwh,
    if(status = 'completed', amount + occupancy_fee, NULL) AS settled_amount
FROM charging_orders JOIN placed_piles USING (pile_id)
QUALIFY rn <= 10
