-- Every minute of the day that an enabled current tariff covers.
-- uses: tariff_upsert
SELECT station_id, unnest(range(start_minute, end_minute)) AS minute, period_type, price_per_kwh
FROM tariff_upsert WHERE enabled
