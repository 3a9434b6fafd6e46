SELECT ts::DATE AS day,
       regexp_replace(concat_ws(',', strftime(ts, '%Y-%m-%d %H:%M:%S'), level, service),
                      '[\r\n]', ' ', 'g') AS line
FROM valid_logs
