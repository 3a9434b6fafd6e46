SELECT line_id, event_type, NOT contains(failed_rules, 'type_known') AS passed FROM judged_events
