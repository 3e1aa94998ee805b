-- uses: charged_minutes
SELECT station_id, day, period_type, count(DISTINCT order_id) AS orders,
    sum(m.seconds)::BIGINT AS seconds, sum(power_kw * m.seconds / 3600) AS energy_kwh,
    sum(power_kw * m.seconds / 3600 * price) AS cost
FROM charged_minutes m WHERE status != 'charging'
GROUP BY ALL
