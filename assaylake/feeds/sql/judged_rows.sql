-- The outcome of every row of the three feeds.
SELECT *, received_at::DATE AS batch_date, failed_rules = '' AS is_valid
FROM (
    SELECT 'sales' AS feed, 'invalid_sale' AS reason, line_id, received_at, failed_rules,
           day::TIMESTAMP AS own_time
    FROM judged_sales
    UNION ALL
    SELECT 'events', 'invalid_event', line_id, received_at, failed_rules, ts FROM judged_events
    UNION ALL
    SELECT 'logs', 'malformed_log', line_id, received_at, failed_rules, ts FROM judged_logs
)
