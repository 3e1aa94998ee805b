-- uses: station_orders
WITH energy AS (
    SELECT station_id, name,
        round(coalesce(sum(energy_kwh::TEXT::DECIMAL(38, 18)), 0), 3)::DECIMAL(18, 3) AS energy_kwh
    FROM station_orders GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY energy_kwh DESC, station_id)::INT AS rn, * FROM energy
QUALIFY rn <= 8
