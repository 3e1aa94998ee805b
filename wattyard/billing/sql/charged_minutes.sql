-- Finished and running charges, cut into the clock minutes that they touch, each with its price.
-- uses: minute_prices, placed_piles
WITH charges AS (
    SELECT *, epoch(started_at)::BIGINT + 8 * 3600 AS first_second, if(status = 'charging',
        date_sub('second', started_at, TIMESTAMP '2026-09-16 04:00:00'),
        greatest(date_sub('second', started_at, ended_at), 1)) AS duration
    FROM charging_orders JOIN placed_piles USING (pile_id)
    WHERE started_at IS NOT NULL AND duration > 0 AND (status = 'charging'
        OR status IN ('awaiting_payment', 'completed') AND ended_at IS NOT NULL)
), pieces AS (
    SELECT *, unnest(range(first_second // 60 * 60, first_second + duration, 60)) AS mark
    FROM charges
)
SELECT id AS order_id, status, c.station_id, power_kw, amount AS stored_amount,
    DATE '1970-01-01' + (mark // 86400)::INT AS day,
    least(mark + 60, first_second + duration) - greatest(mark, first_second) AS seconds,
    coalesce(period_type, 'fixed') AS period_type, coalesce(price_per_kwh, fixed_price) AS price
FROM pieces c
LEFT JOIN minute_prices m ON m.station_id = c.station_id AND minute = mark // 60 % 1440
