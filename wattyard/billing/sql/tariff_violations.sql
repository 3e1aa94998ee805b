WITH listed AS (
    SELECT save_id, station_id, generate_subscripts(periods, 1) AS place, unnest(periods) AS p
    FROM tariff_saves
), spans AS (
    SELECT * FROM listed
    WHERE p.start_minute >= 0 AND p.end_minute <= 1440 AND p.start_minute < p.end_minute
)
SELECT save_id, 'unknown_station' AS rule, station_id
FROM tariff_saves ANTI JOIN charging_stations ON id = station_id
UNION
SELECT save_id, 'bad_rule', station_id FROM tariff_saves
WHERE (free_move_minutes >= 0 AND occupancy_fee_per_minute >= 0 AND occupancy_fee_cap >= 0
    AND isfinite(occupancy_fee_per_minute) AND isfinite(occupancy_fee_cap)) IS NOT TRUE
UNION
SELECT save_id, 'bad_range', station_id FROM listed ANTI JOIN spans USING (save_id, place)
UNION
SELECT save_id, 'bad_type', station_id FROM listed
WHERE (p.period_type IN ('peak', 'flat', 'valley')) IS NOT TRUE
UNION
SELECT save_id, 'bad_price', station_id FROM listed
WHERE (p.price_per_kwh >= 0 AND isfinite(p.price_per_kwh)) IS NOT TRUE
UNION
SELECT save_id, 'overlap', a.station_id FROM spans a JOIN spans b USING (save_id)
WHERE a.place < b.place AND a.p.start_minute < b.p.end_minute AND b.p.start_minute < a.p.end_minute
