WITH gaps AS (
    SELECT service, ts AS silent_from,
           lead(ts) OVER (PARTITION BY service ORDER BY ts) AS silent_to,
           epoch_us(silent_to) - epoch_us(ts) AS micros
    FROM valid_logs
)
SELECT service, (row_number() OVER longest_first)::INT AS position, silent_from, silent_to,
       micros // 1000000 AS seconds
FROM gaps
WHERE micros > 0
WINDOW longest_first AS (PARTITION BY service ORDER BY micros DESC, silent_from)
QUALIFY position <= 3
