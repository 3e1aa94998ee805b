-- uses: dwd_charge_detail
SELECT * FROM dwd_charge_detail WHERE status IN ('charging', 'awaiting_payment', 'completed')
