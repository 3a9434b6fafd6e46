-- Each readable time text of the three feeds, with its day as written and its instant in UTC.
WITH texts AS (
    SELECT sale_date AS text FROM sales_feed
    UNION SELECT ts_text FROM event_fields
    UNION SELECT ts_text FROM log_fields
), parts AS (
    SELECT text, regexp_extract(
        text,
        '^[[:space:]]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ](\d\d?)(?::(\d\d?)(?::(\d\d?)'
            || '(?:\.(\d+))?(?:Z|([+-])(\d\d):([0-5]\d))?)?)?)?)?)?[[:space:]]*$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zh', 'zm']) AS p
    FROM texts
), numbers AS (
    SELECT text,
           TRY_CAST(concat_ws('-', p.y, coalesce(nullif(p.mo, ''), '1'),
                              coalesce(nullif(p.d, ''), '1')) AS DATE) AS day,
           ('0' || p.h)::INT AS h, ('0' || p.mi)::INT AS mi, ('0' || p.s)::INT AS s,
           rpad(p.fraction, 6, '0')::INT AS micros,
           (('0' || p.zh)::INT * 60 + ('0' || p.zm)::INT) * if(p.sign = '-', -1, 1) AS zone_minutes
    FROM parts
    WHERE p.y NOT IN ('', '0000')
)
SELECT text, day,
       day + to_minutes(h * 60 + mi - zone_minutes) + to_microseconds(s * 1000000 + micros)
           AS instant
FROM numbers
WHERE day IS NOT NULL AND h < 24 AND mi < 60 AND s < 60 AND abs(zone_minutes) <= 18 * 60
