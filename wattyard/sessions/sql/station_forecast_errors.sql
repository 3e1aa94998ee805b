-- uses: seasonal_outcomes
SELECT station_id, target, count(*) AS n, avg(abs(actual - predicted)) AS mae,
    avg(actual) AS zero_mae
FROM seasonal_outcomes WHERE split = 'test' GROUP BY ALL
