-- uses: minute_prices
SELECT id AS station_id, s.price_per_kwh AS fixed_price,
    coalesce(m.price_per_kwh, s.price_per_kwh) AS current_price, period_type,
    (SELECT count(start_minute) FROM tariff_upsert t WHERE t.station_id = id)::INT AS period_count,
    free_move_minutes
FROM charging_stations s
LEFT JOIN minute_prices m ON m.station_id = id AND minute = 720
LEFT JOIN current_rules r ON r.station_id = id
WHERE status = 'active'
