-- Every parsed extract row with the reason to drop it, if any.
-- uses: orders_parsed, placed_piles
WITH checked AS (
    SELECT *, CASE
        WHEN id IS NULL OR user_id IS NULL OR pile_id IS NULL THEN 'bad_id'
        WHEN created_at IS NULL OR bad_time THEN 'bad_time'
        WHEN coalesce(status, '') NOT IN
            ('reserved', 'charging', 'awaiting_payment', 'completed', 'cancelled') THEN 'bad_status'
        WHEN coalesce(kwh, -1) < 0 OR coalesce(amount, -1) < 0 OR coalesce(occupancy_fee, -1) < 0
            THEN 'bad_number'
        WHEN ended_at < started_at THEN 'end_before_start' END AS defect
    FROM orders_parsed
)
SELECT * EXCLUDE (defect), CASE
    WHEN defect IS NOT NULL THEN defect
    WHEN row_number() OVER rivals > 1 THEN 'duplicate'
    WHEN user_id NOT IN (SELECT id FROM app_users) THEN 'unknown_user'
    WHEN pile_id NOT IN (SELECT pile_id FROM placed_piles) THEN 'unknown_pile' END AS reason
FROM checked
WINDOW rivals AS (
    PARTITION BY id, defect
    ORDER BY created_at DESC, kwh DESC, amount DESC, occupancy_fee DESC, status DESC, user_id DESC,
        pile_id DESC, started_at DESC NULLS LAST, ended_at DESC NULLS LAST,
        platform DESC NULLS LAST, soc DESC NULLS LAST)
