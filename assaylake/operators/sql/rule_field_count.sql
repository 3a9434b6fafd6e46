SELECT line_id, line, n_fields = 3 AS passed FROM log_fields
