-- Every log line with its time and the rules it fails.
SELECT l.*, t.instant AS ts,
       concat_ws(',', if(n_fields = 3, NULL, 'three_fields'),
                 if(t.instant IS NOT NULL, NULL, 'ts_parses')) AS failed_rules
FROM log_fields l LEFT JOIN time_values t ON t.text = l.ts_text
