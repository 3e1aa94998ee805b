-- uses: dashboard_records, quality_counters
WITH sizes AS (
    SELECT table_name, count(line_no) AS row_count,
        coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS null_cells
    FROM unnest([
        'ads_kpi_overview', 'ads_user_level_dist', 'ads_user_radar', 'ads_platform_dist',
        'ads_hour_trend', 'ads_station_type_eff', 'ads_week_compare', 'ads_battery_health',
        'ads_area_cost', 'ads_station_topn']) listed (table_name)
    LEFT JOIN dashboard_records USING (table_name)
    GROUP BY table_name
), reasons AS (
    SELECT *, CASE
        WHEN table_name = 'ads_platform_dist' AND (SELECT platform_rows FROM quality_counters) = 0
            THEN 'no_platform'
        WHEN table_name = 'ads_battery_health' AND (SELECT soc_rows FROM quality_counters) = 0
            THEN 'no_soc'
        WHEN row_count = 0 THEN 'empty'
        WHEN table_name = 'ads_user_radar' AND null_cells > 0 THEN 'not_normalisable' END AS reason
    FROM sizes
)
SELECT table_name, row_count, null_cells, reason IS NULL AS available, reason FROM reasons
