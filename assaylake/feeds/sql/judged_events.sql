-- Every event line with its typed values and the rules it fails.
WITH typed AS (
    SELECT e.*, t.instant AS ts,
           TRY_CAST(regexp_extract(user_text, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT)
               AS user_id
    FROM event_fields e LEFT JOIN time_values t ON t.text = e.ts_text
)
SELECT *, concat_ws(',',
           if(user_id IS NOT NULL, NULL, 'user_present'),
           if(event_type IN ('click', 'view', 'purchase', 'add_to_cart', 'remove_from_cart'),
              NULL, 'type_known'),
           if(ts IS NOT NULL, NULL, 'ts_parses')) AS failed_rules
FROM typed
