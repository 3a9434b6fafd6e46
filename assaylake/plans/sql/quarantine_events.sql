SELECT line_id, received_at::DATE AS batch_date, user_text AS user_id, event_type, ts_text AS ts,
       line AS raw_line, 'invalid_event' AS quarantine_reason, failed_rules
FROM judged_events
WHERE failed_rules <> ''
