-- Every row of the ten dashboard tables as text fields, numbered in key order.
-- uses: ads_kpi_overview, ads_user_level_dist, ads_user_radar, ads_platform_dist, ads_hour_trend
-- uses: ads_station_type_eff, ads_week_compare, ads_battery_health, ads_area_cost, ads_station_topn
SELECT 'ads_kpi_overview' AS table_name, 1::BIGINT AS line_no, [UNPACK(COLUMNS(*)::TEXT)] AS fields
FROM ads_kpi_overview
UNION ALL
SELECT 'ads_user_level_dist', row_number() OVER (ORDER BY user_level), [UNPACK(COLUMNS(*)::TEXT)]
FROM ads_user_level_dist
UNION ALL
SELECT 'ads_user_radar', row_number() OVER (ORDER BY user_level, dim_name),
    [UNPACK(COLUMNS(*)::TEXT)]
FROM ads_user_radar
UNION ALL
SELECT 'ads_platform_dist', row_number() OVER (ORDER BY phone_type), [UNPACK(COLUMNS(*)::TEXT)]
FROM ads_platform_dist
UNION ALL
SELECT 'ads_hour_trend', row_number() OVER (ORDER BY hour), [UNPACK(COLUMNS(*)::TEXT)]
FROM ads_hour_trend
UNION ALL
SELECT 'ads_station_type_eff', row_number() OVER (ORDER BY gun_type), [UNPACK(COLUMNS(*)::TEXT)]
FROM ads_station_type_eff
UNION ALL
SELECT 'ads_week_compare', row_number() OVER (ORDER BY day_type), [UNPACK(COLUMNS(*)::TEXT)]
FROM ads_week_compare
UNION ALL
SELECT 'ads_battery_health', row_number() OVER (ORDER BY health_level), [UNPACK(COLUMNS(*)::TEXT)]
FROM ads_battery_health
UNION ALL
SELECT 'ads_area_cost', row_number() OVER (ORDER BY station_area), [UNPACK(COLUMNS(*)::TEXT)]
FROM ads_area_cost
UNION ALL
SELECT 'ads_station_topn', rn, [UNPACK(COLUMNS(*)::TEXT)] FROM ads_station_topn
