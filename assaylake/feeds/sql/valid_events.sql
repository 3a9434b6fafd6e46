SELECT line_id, received_at, user_id, event_type, ts FROM judged_events WHERE failed_rules = ''
