-- Every log line with its first three fields.
SELECT line_id, received_at, line, len(fields) AS n_fields,
       fields[1] AS ts_text, fields[2] AS level, fields[3] AS service
FROM (SELECT *, string_split(line, ',') AS fields FROM log_feed)
