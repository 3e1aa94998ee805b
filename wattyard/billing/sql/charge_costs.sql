-- The unrounded cost of each charge, from its rounded energy at each price.
-- uses: charged_minutes
WITH pools AS (
    SELECT order_id, status, station_id, power_kw, stored_amount, price, sum(seconds) AS seconds
    FROM charged_minutes GROUP BY ALL
)
SELECT order_id, status, station_id, power_kw, stored_amount,
    sum(seconds)::BIGINT AS duration_seconds,
    sum(round((greatest(power_kw, 0) * seconds / 3600)::DECIMAL(20, 9), 3)
        * price::TEXT::DECIMAL(22, 16)) AS cost
FROM pools GROUP BY ALL
