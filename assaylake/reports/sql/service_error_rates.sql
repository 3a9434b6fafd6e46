SELECT service, date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (level = 'DEBUG') AS n_debug, count(*) FILTER (level = 'INFO') AS n_info,
       count(*) FILTER (level = 'WARNING') AS n_warning,
       count(*) FILTER (level = 'ERROR') AS n_error,
       count(*) - n_debug - n_info - n_warning - n_error AS n_other,
       count(*) AS n_logs, 100 * n_error / n_logs AS error_pct
FROM valid_logs
GROUP BY service, hour_start
