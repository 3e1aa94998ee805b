-- uses: accepted_saves, accepted_periods, placed_piles
WITH versioned AS (
    SELECT id AS order_id, p.station_id, save_id, enabled, fixed_price,
        ((hour(started_at) + 8) % 24 * 60 + minute(started_at))::INT AS minute_of_day
    FROM charging_orders JOIN placed_piles p USING (pile_id)
    LEFT JOIN accepted_saves s ON s.station_id = p.station_id AND saved_at <= started_at
    WHERE started_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at DESC, save_id DESC) = 1
)
SELECT order_id, station_id, v.save_id, minute_of_day,
    coalesce(period_type, 'fixed') AS period_type,
    coalesce(price_per_kwh, fixed_price) AS price_per_kwh
FROM versioned v
LEFT JOIN accepted_periods p ON p.save_id = v.save_id AND enabled
    AND minute_of_day >= start_minute AND minute_of_day < end_minute
