SELECT line_id, strftime(ts, '%Y-%m-%d') AS date_text,
       strftime(ts, '%Y-%m-%dT%H:%M:%S') AS event_text,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS log_text
FROM valid_logs
