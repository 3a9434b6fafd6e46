SELECT 'sales_feed' AS table_name, true AS found, count(*) AS n_rows FROM sales_feed
UNION ALL SELECT 'sales_files', true, count(*) FROM sales_files
UNION ALL SELECT 'event_feed', true, count(*) FROM event_feed
UNION ALL SELECT 'log_feed', true, count(*) FROM log_feed
UNION ALL SELECT 'crm_clients', true, count(*) FROM crm_clients
UNION ALL SELECT 'crm_edits', true, count(*) FROM crm_edits
