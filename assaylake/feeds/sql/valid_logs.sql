SELECT line_id, received_at, ts, level, service FROM judged_logs WHERE failed_rules = ''
