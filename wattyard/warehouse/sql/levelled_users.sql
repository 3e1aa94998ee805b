-- uses: dws_user_agg
SELECT *, CASE WHEN charge_count >= 10 THEN '高频用户' WHEN charge_count >= 3 THEN '中频用户'
    ELSE '低频用户' END AS user_level
FROM dws_user_agg
