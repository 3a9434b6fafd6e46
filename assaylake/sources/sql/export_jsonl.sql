SELECT json_object('user_id', user_id,
                   'event', if(contains(failed_rules, 'type_known'), NULL, event_type),
                   'timestamp', strftime(ts, '%Y-%m-%dT%H:%M:%S'))::VARCHAR AS line
FROM judged_events
