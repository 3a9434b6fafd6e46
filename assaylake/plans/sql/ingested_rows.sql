SELECT 'sales' AS feed, count(*) AS n_rows FROM sales_feed
UNION ALL SELECT 'events', count(*) FROM event_feed
UNION ALL SELECT 'logs', count(*) FROM log_feed
UNION ALL SELECT 'clients', count(*) FROM crm_clients
