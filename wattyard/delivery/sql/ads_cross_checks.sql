-- uses: ads_kpi_overview, ads_hour_trend, ads_week_compare, ads_battery_health, ads_platform_dist
-- uses: ads_station_topn, quality_counters
WITH figures AS (FROM ads_kpi_overview POSITIONAL JOIN quality_counters), checks AS (
    SELECT unnest(map_entries(MAP {
        'hour_sessions': [(SELECT sum(sessions) FROM ads_hour_trend), sessions],
        'hour_kwh': [(SELECT sum(total_kwh) FROM ads_hour_trend), total_kwh],
        'week_sessions': [(SELECT sum(sessions) FROM ads_week_compare), sessions],
        'week_kwh': [(SELECT sum(total_kwh) FROM ads_week_compare), total_kwh],
        'categories': [(SELECT count(DISTINCT hour) FROM ads_hour_trend)
            + (SELECT count(DISTINCT day_type) FROM ads_week_compare), 26],
        'row_balance': [valid_count + rejected_count, raw_count],
        'abnormal_rate': [abnormal_rate,
            round((100 * rejected_count / greatest(raw_count, 1))::DECIMAL(18, 11), 3)],
        'soc_total': [(SELECT coalesce(sum(sess_count), 0) FROM ads_battery_health), soc_rows],
        'platform_present': [(SELECT sign(count(*)) FROM ads_platform_dist), sign(platform_rows)],
        'top_sessions': [(SELECT coalesce(sum(total_sessions), 0) FROM ads_station_topn), sessions],
        'optional_rows': [greatest(platform_rows, soc_rows), sessions]
    })) AS entry
    FROM figures
)
SELECT entry.key AS check_name, entry.value[1]::DECIMAL(24, 3) AS actual,
    entry.value[2]::DECIMAL(24, 3) AS expected,
    if(check_name IN ('top_sessions', 'optional_rows'), actual <= expected, actual = expected)
        AS passed
FROM checks
