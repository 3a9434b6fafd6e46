SELECT line_id, received_at::DATE AS batch_date, ts_text AS ts, level, service,
       line AS raw_line, 'malformed_log' AS quarantine_reason, failed_rules
FROM judged_logs
WHERE failed_rules <> ''
