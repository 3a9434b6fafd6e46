SELECT line_id, ts_text AS ts, level, service FROM log_fields
