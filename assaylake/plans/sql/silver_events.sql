SELECT user_id, event_type, ts FROM valid_events
