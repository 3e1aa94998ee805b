-- uses: accepted_saves
SELECT station_id, save_id, saved_at, enabled IS TRUE AS enabled, free_move_minutes,
    occupancy_fee_per_minute, occupancy_fee_cap
FROM accepted_saves
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY saved_at DESC, save_id DESC) = 1
