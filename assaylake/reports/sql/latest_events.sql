SELECT (row_number() OVER (ORDER BY ts DESC, user_id, event_type))::INT AS position,
       user_id, event_type, ts
FROM valid_events
QUALIFY position <= 15
