WITH bad AS (
    SELECT service, time_bucket(INTERVAL 5 MINUTE, ts) AS start, count(*) AS lines,
           count(*) FILTER (level = 'ERROR') AS errors
    FROM valid_logs
    GROUP BY service, start
    HAVING errors >= 3 AND errors * 2 >= lines
)
SELECT service, min(start) AS incident_start, max(start) + INTERVAL 5 MINUTE AS incident_end,
       sum(lines)::BIGINT AS n_logs, sum(errors)::BIGINT AS n_errors, max(errors) AS peak_errors
FROM (SELECT *, start - to_minutes(5 * row_number() OVER (PARTITION BY service ORDER BY start))
                    AS run
      FROM bad)
GROUP BY service, run
