-- uses: dwd_charge_detail
SELECT id, user_id, station_id, status, created_at, charge_date, kwh, total_fee
FROM dwd_charge_detail
