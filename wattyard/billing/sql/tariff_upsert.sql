-- uses: current_rules, accepted_periods
SELECT * FROM current_rules LEFT JOIN accepted_periods USING (save_id)
