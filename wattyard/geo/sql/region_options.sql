WITH paths AS (
    SELECT list_transform([province, city, district], lambda x: if(x = '', '未分区', x))[:level]
        AS path, count(*) AS stations
    FROM (SELECT *, unnest([1, 2, 3]) AS level FROM charging_stations) GROUP BY ALL
)
SELECT len(path)::INT AS level, path[1] AS province, path[2] AS city, path[3] AS district,
    row_number() OVER (PARTITION BY array_pop_back(path)
        ORDER BY path[-1] = '未分区', lower(path[-1]), path[-1])::INT AS position,
    stations
FROM paths
