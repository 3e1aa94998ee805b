-- uses: tariff_violations
SELECT * FROM tariff_saves ANTI JOIN tariff_violations USING (save_id)
