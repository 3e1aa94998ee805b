WITH orders_marked AS (
    SELECT *, status IN ('reserved', 'charging', 'awaiting_payment') AS active FROM charging_orders
), verdicts (table_name, id, rules) AS (
    SELECT 'app_users', id, MAP {
        'bad_phone': NOT regexp_full_match(phone, '1[3-9][0-9]{9}'),
        'repeated_phone': count(*) OVER (PARTITION BY phone) > 1,
        'negative_value': wallet_balance < 0}
    FROM app_users
    UNION ALL
    SELECT 'charging_stations', id, MAP {
        'bad_name': length(trim(name, ' ')) NOT BETWEEN 1 AND 100,
        'bad_city': length(trim(city, ' ')) > 50,
        'bad_coordinate': abs(latitude) > 90 OR abs(longitude) > 180,
        'negative_value': price_per_kwh < 0}
    FROM charging_stations
    UNION ALL
    SELECT 'charging_piles', id, MAP {
        'unknown_station': station_id NOT IN (SELECT id FROM charging_stations),
        'repeated_code': count(*) OVER (PARTITION BY code) > 1,
        'bad_power': power_kw <= 0}
    FROM charging_piles
    UNION ALL
    SELECT 'charging_orders', id, MAP {
        'unknown_user': user_id NOT IN (SELECT id FROM app_users),
        'unknown_pile': pile_id NOT IN (SELECT id FROM charging_piles),
        'negative_value': least(energy_kwh, amount, occupancy_fee) < 0,
        'end_before_start': ended_at < started_at,
        'missing_time': status IN ('awaiting_payment', 'completed')
            AND (started_at IS NULL OR ended_at IS NULL),
        'user_conflict': active AND count(*) OVER (PARTITION BY active, user_id) > 1,
        'pile_conflict': active AND count(*) OVER (PARTITION BY active, pile_id) > 1}
    FROM orders_marked
    UNION ALL
    SELECT 'recharge_records', id, MAP {
        'unknown_user': user_id NOT IN (SELECT id FROM app_users), 'bad_amount': amount <= 0}
    FROM recharge_records
)
SELECT table_name, id, entry.key AS rule
FROM (SELECT *, unnest(map_entries(rules)) AS entry FROM verdicts)
WHERE entry.value
