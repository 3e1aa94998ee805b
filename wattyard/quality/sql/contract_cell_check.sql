WITH cells AS (
    SELECT unnest(['id', 'user_id', 'pile_id', 'status', 'platform', 'energy_kwh', 'amount',
            'occupancy_fee', 'soc']) AS column_name,
        trim(unnest([id, user_id, pile_id, status, platform, energy_kwh, amount, occupancy_fee,
            soc]), ' ') AS text,
        unnest([0, 0, 0, NULL, NULL, 3, 2, 2, 3]) AS scale,
        unnest([NULL, NULL, NULL, NULL, NULL, 15, 16, 16, 5]) AS whole_digits
    FROM order_extract
), judged AS (
    SELECT column_name, try_cast(text AS DECIMAL(38, 18)) AS value, CASE
        WHEN coalesce(text, '') = '' THEN if(column_name IN ('platform', 'soc'), NULL, 'missing')
        WHEN scale IS NULL THEN if(length(text) > 20 OR contains(text, chr(0)), 'bad_text', NULL)
        WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_number'
        WHEN value IS NULL OR abs(value) >= (10 ** whole_digits)::BIGINT
            OR try_cast(floor(value) AS BIGINT) IS NULL THEN 'overflow'
        WHEN length(rtrim(split_part(value::TEXT, '.', 2), '0')) > scale
            OR value = 0 AND regexp_matches(text, '^[^eE]*[1-9]') THEN 'scale'
        WHEN scale > 0 AND value < 0 OR column_name = 'soc' AND value > 100 THEN 'range'
        END AS broken
    FROM cells
), keyed AS (
    SELECT column_name, coalesce(broken, CASE
        WHEN column_name = 'id' AND row_number() OVER (PARTITION BY column_name, broken, value) > 1
        THEN 'duplicate_key' END) AS rule
    FROM judged
)
SELECT column_name, rule, count(*) AS violations FROM keyed WHERE rule IS NOT NULL GROUP BY ALL
