SELECT line_id, unnest(range(len(fields)))::INT AS field_index, unnest(fields) AS field
FROM (SELECT line_id, string_split(line, ',') AS fields FROM log_feed)
