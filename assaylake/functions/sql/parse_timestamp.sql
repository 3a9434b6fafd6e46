SELECT line_id, ts_text AS ts, judged_events.ts AS instant FROM judged_events
