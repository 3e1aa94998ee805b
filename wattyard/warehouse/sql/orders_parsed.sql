-- uses: extract_times
WITH trimmed AS (
    SELECT trim(COLUMNS(*), ' ') FROM order_extract
), spelled AS (
    SELECT status, created_at, started_at, ended_at, platform,
        regexp_extract(COLUMNS(['id', 'user_id', 'pile_id']), '^[1-9]\d*$'),
        regexp_extract(
            COLUMNS(['energy_kwh', 'amount', 'occupancy_fee', 'soc']),
            '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
    FROM trimmed
)
SELECT try_cast(id AS BIGINT) AS id,
    try_cast(user_id AS BIGINT) AS user_id,
    try_cast(pile_id AS BIGINT) AS pile_id,
    status,
    c.clock + to_minutes(480 - coalesce(c.minutes, 480)) AS created_at,
    s.clock + to_minutes(480 - coalesce(s.minutes, 480)) AS started_at,
    e.clock + to_minutes(480 - coalesce(e.minutes, 480)) AS ended_at,
    try_cast(energy_kwh AS DECIMAL(18, 3)) AS kwh,
    try_cast(amount AS DECIMAL(18, 2)) AS amount,
    try_cast(occupancy_fee AS DECIMAL(18, 2)) AS occupancy_fee,
    CASE WHEN regexp_full_match(platform, '[iI][oO][sS]') THEN 'iOS'
        WHEN regexp_full_match(platform, '(?i)android') THEN 'Android'
        WHEN regexp_full_match(platform, '(?i)web') THEN 'Web'
        WHEN platform != '' THEN '其他' END AS platform,
    if(try_cast(soc AS DOUBLE) BETWEEN 0 AND 100, try_cast(soc AS DOUBLE), NULL) AS soc,
    (o.started_at != '' AND s.clock IS NULL OR o.ended_at != '' AND e.clock IS NULL) IS TRUE
        AS bad_time
FROM spelled o
LEFT JOIN extract_times c ON c.text = o.created_at
LEFT JOIN extract_times s ON s.text = o.started_at
LEFT JOIN extract_times e ON e.text = o.ended_at
