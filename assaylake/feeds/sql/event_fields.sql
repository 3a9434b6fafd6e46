-- Every event line with its three fields as text; a line that is no JSON object has none.
SELECT line_id, received_at, line, object,
       json_extract_string(object, '$.user_id') AS user_text,
       json_extract_string(object, '$.event') AS event_type,
       json_extract_string(object, '$.timestamp') AS ts_text
FROM (SELECT *, if(json_valid(line) AND regexp_matches(line, '^\s*\{'), line, NULL) AS object
      FROM event_feed)
