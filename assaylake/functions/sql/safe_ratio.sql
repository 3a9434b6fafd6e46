SELECT service,
       coalesce(count_if(level = 'ERROR') / nullif(count_if(level = 'WARNING'), 0), 0)
           AS errors_per_warning
FROM valid_logs
GROUP BY service
