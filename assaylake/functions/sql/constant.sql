SELECT line_id, quarantine_reason FROM quarantine_logs
