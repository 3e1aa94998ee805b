-- uses: placed_piles
WITH listed AS (
    SELECT unnest(['', 'EV hub', '-p002']) AS needle, o.id AS order_id,
        printf('#%06d', o.id) AS order_no, phone, pile_code, station_name, o.status, amount,
        coalesce(date_sub('second', started_at, coalesce(ended_at, '2026-09-16 04:00:00')), 0)
            AS duration_seconds
    FROM charging_orders o JOIN placed_piles USING (pile_id) JOIN app_users u ON u.id = o.user_id
)
SELECT * FROM listed
WHERE contains(lower(concat_ws(chr(10), order_no, phone, pile_code, station_name)), lower(needle))
QUALIFY row_number() OVER (PARTITION BY needle ORDER BY order_id DESC) <= 500
