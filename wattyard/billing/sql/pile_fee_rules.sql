-- uses: current_rules, placed_piles
SELECT pile_id, station_id, coalesce(free_move_minutes, 0) AS free_minutes,
    coalesce(occupancy_fee_per_minute, 0)::TEXT::DECIMAL(26, 16) AS rate,
    nullif(occupancy_fee_cap, 0)::TEXT::DECIMAL(26, 16) AS cap
FROM placed_piles LEFT JOIN current_rules USING (station_id)
