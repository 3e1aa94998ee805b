-- uses: forecast_risk_summary
SELECT count(*) AS stations, count(*) FILTER (risk = '高负荷提示') AS high_load_stations,
    coalesce(sum(COLUMNS('^load_\d+h$')), 0)
FROM forecast_risk_summary
