-- Each readable time text of the extract, as a clock reading and its offset in minutes, if any.
WITH texts AS (
    SELECT DISTINCT trim(unnest([created_at, started_at, ended_at]), ' ') AS text
    FROM order_extract
), parts AS (
    SELECT text, unnest(regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(Z|([+-])(\d\d):?([0-5]\d))?$',
        ['reading', 'suffix', 'sign', 'hh', 'mm']))
    FROM texts
)
SELECT text, try_cast(reading AS TIMESTAMP) AS clock,
    CASE WHEN suffix = 'Z' THEN 0
        WHEN suffix != '' THEN (hh::INT * 60 + mm::INT) * if(sign = '-', -1, 1) END AS minutes
FROM parts
WHERE year(clock) > 0 AND abs(coalesce(minutes, 0)) <= 18 * 60
