-- uses: live_set_aside, placed_piles
WITH sessions AS (
    SELECT id, user_id, station_id, station_area, pile_type, energy_kwh AS kwh,
        if(status = 'completed', amount + occupancy_fee, 0) AS fee,
        coalesce(started_at, created_at) + INTERVAL 8 HOUR AS begun
    FROM charging_orders JOIN placed_piles USING (pile_id) ANTI JOIN live_set_aside USING (id)
    WHERE status IN ('charging', 'awaiting_payment', 'completed')
), users AS (
    SELECT count(s.id) AS n, coalesce(sum(kwh), 0) AS energy, coalesce(sum(fee), 0) AS paid,
        if(n >= 10, '高频用户', if(n >= 3, '中频用户', '低频用户')) AS level
    FROM app_users u LEFT JOIN sessions s ON user_id = u.id GROUP BY u.id
), radar AS (
    SELECT level, unnest(['充电频次', '累计电量', '消费金额', '单次电量']) AS axis,
        unnest([avg(n), avg(energy), avg(paid), avg(energy / greatest(n, 1))]) AS mean
    FROM users GROUP BY level
), groups AS (
    SELECT kind, item, count(id) AS n, coalesce(sum(kwh), 0) AS energy,
        coalesce(sum(fee), 0) AS paid, sum(count(id)) OVER (PARTITION BY kind) AS all_n,
        max(count(id)) OVER (PARTITION BY kind) AS top_n
    FROM (
        SELECT 'all' AS kind, '' AS item
        UNION SELECT 'hour', range::TEXT FROM range(24)
        UNION SELECT 'week', unnest(['工作日', '周末'])
        UNION SELECT 'type', type FROM charging_piles
        UNION SELECT 'area', station_area FROM sessions
        UNION SELECT 'station', id::TEXT FROM charging_stations
    ) LEFT JOIN (
        SELECT *, unnest(['all', 'hour', 'week', 'type', 'area', 'station']) AS kind,
            unnest(['', hour(begun)::TEXT, if(isodow(begun) >= 6, '周末', '工作日'), pile_type,
                station_area, station_id::TEXT]) AS item
        FROM sessions
    ) USING (kind, item)
    GROUP BY kind, item
), cells (section, item, figures) AS (
    SELECT 'ads_kpi_overview', item, MAP {'sessions': n, 'total_kwh': energy, 'total_fee': paid,
        'station_count': (SELECT count(*) FROM charging_stations), 'abnormal_rate': NULL}
    FROM groups WHERE kind = 'all'
    UNION ALL
    SELECT 'ads_user_level_dist', level, MAP {'user_count': count(*)} FROM users GROUP BY level
    UNION ALL
    SELECT 'ads_user_radar', level || '|' || axis, MAP {'dim_value':
        100 * (mean - min(mean) OVER w) / nullif(round(max(mean) OVER w - min(mean) OVER w, 11), 0)}
    FROM radar WINDOW w AS (PARTITION BY axis)
    UNION ALL
    SELECT 'ads_hour_trend', item,
        MAP {'sessions': n, 'total_kwh': energy, 'is_peak': (n > 0 AND n * 24 >= all_n)::INT}
    FROM groups WHERE kind = 'hour'
    UNION ALL
    SELECT 'ads_station_type_eff', item, MAP {'utilization_rate': 100 * n / greatest(top_n, 1),
        'daily_kwh': energy / (SELECT count(*) FROM charging_piles WHERE type = item)
            / (SELECT coalesce(max(begun::DATE) - min(begun::DATE) + 1, 1) FROM sessions),
        'avg_fee_per_kwh': paid / nullif(energy, 0)}
    FROM groups WHERE kind = 'type'
    UNION ALL
    SELECT 'ads_week_compare', item,
        MAP {'sessions': n, 'total_kwh': energy, 'pct': 100 * n / greatest(all_n, 1)}
    FROM groups WHERE kind = 'week'
    UNION ALL
    SELECT 'ads_area_cost', item, MAP {'revenue': paid, 'cost': energy * 0.6,
        'profit': paid - energy * 0.6, 'profit_rate': 100 * (paid - energy * 0.6) / nullif(paid, 0)}
    FROM groups WHERE kind = 'area'
    UNION ALL
    SELECT 'ads_station_topn', item, MAP {'rn': row_number() OVER w, 'total_sessions': n,
        'total_kwh': energy, 'total_fee': paid, 'utilization_rate': 100 * n / greatest(top_n, 1)}
    FROM groups WHERE kind = 'station'
    WINDOW w AS (ORDER BY n DESC, round(energy, 9) DESC, item::BIGINT)
    QUALIFY row_number() OVER w <= 10
    UNION ALL
    SELECT 'pile_status', status, MAP {'pile_count': count(*)} FROM charging_piles GROUP BY status
    UNION ALL
    SELECT 'pile_types', type, MAP {'pile_count': count(*)} FROM charging_piles GROUP BY type
)
SELECT section, item, unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value
FROM cells
