-- uses: seasonal_outcomes
WITH errors AS (
    SELECT *, unnest(['zero', 'seasonal']) AS model, unnest([actual, actual - predicted]) AS error
    FROM seasonal_outcomes
)
SELECT split, model, target, scope AS horizon, count(*) AS n, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse, count(*) FILTER (actual > 0) AS nonzero_n,
    avg(abs(error)) FILTER (actual > 0) AS nonzero_mae
FROM errors e
JOIN unnest(['all', '1', '6', '24']) scopes (scope) ON scope IN ('all', e.horizon::TEXT)
GROUP BY ALL
